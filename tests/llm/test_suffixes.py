"""The suffix array against plain sorting."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from seclens.llm.suffixes import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)))
@example(b"")
@example(b"a" * 50)
@example(b"abcab" * 9)
def test_suffixes_in_order(text):
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
