import random

import pytest

LATIN = "the of and to in for with on by from that this as is was are or an be it".split()


@pytest.fixture(scope="session")
def docs(spark):
    """Documents made up for the tests: copies, near copies, shared passages, nulls, odd white space, a hot source, a long text."""
    draw = random.Random(7)

    def words(n):
        return " ".join(draw.choice(LATIN) if draw.random() < 0.4 else "".join(draw.choices("aeioustrnl", k=draw.randint(3, 9)))
                        for _ in range(n))

    passage, base = words(40), words(120)
    texts = [words(draw.randint(0, 150)) for _ in range(60)]
    texts += [base] * 15 + [base.replace(" the ", " a ", 1), base + " end"] + [words(20) + "\n" + passage + "\n" + words(9) for _ in range(10)]
    texts += [None, None, "", " \t\n", "ééé ñandú über", "x", "12 34 !!", "😀 a\x00b", words(20_000), "la " * 900]
    rows = [(i * 3, text, None if i % 9 == 4 else "hot" if i % 3 else f"s{i % 7}", ["en", "xx", None][i % 3], "extra")
            for i, text in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, lang string, taken string"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}
