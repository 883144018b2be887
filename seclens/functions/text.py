"""Text expressions: location parts, user-agent parts, character statistics, trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between city and state in location text.
LOCATION_SEPARATOR = ", "

# Lower-case substrings that mark lorem-ipsum filler text, in alphabetical order.
FILLER_MARKERS = [
    "adipiscing", "aliqua", "consectetur", "dolor", "dolore", "eiusmod", "elit", "incididunt",
    "ipsum", "labore", "lorem", "magna", "sed do", "sit amet", "tempor",
]
FILLER_MIN_HITS = 3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def city_part(location: Column | str) -> Column:
    """Text before the first comma-space, or the whole text; null stays null."""
    return F.substring_index(_c(location), LOCATION_SEPARATOR, 1)


def state_part(location: Column | str) -> Column:
    """Text between the first and second comma-space; null when there is none."""
    return F.get(F.split(_c(location), LOCATION_SEPARATOR), 1)


def ua_product(ua: Column | str) -> Column:
    """Text before the first '/', or before the first space when there is no '/'."""
    ua = _c(ua)
    return F.when(F.instr(ua, "/") > 0, F.substring_index(ua, "/", 1)).otherwise(
        F.substring_index(ua, " ", 1))


def ua_version(ua: Column | str) -> Column:
    """Text after the first '/' up to the next space or the end; null without '/'."""
    ua = _c(ua)
    pos = F.instr(ua, "/")
    after = F.substring(ua, pos + 1, F.length(ua))
    return F.when(pos > 0, F.substring_index(after, " ", 1))


def ua_platform(ua: Column | str) -> Column:
    """Parts inside the first '(' and the next ')', split on '; '; null without them."""
    ua = _c(ua)
    open_pos = F.instr(ua, "(")
    rest = F.substring(ua, open_pos + 1, F.length(ua))
    close_pos = F.instr(rest, ")")
    inside = F.substring(rest, F.lit(1), close_pos - 1)
    return F.when((open_pos > 0) & (close_pos > 0), F.split(inside, "; "))


def ua_trailing(ua: Column | str) -> Column:
    """Text after the first ')' that follows the first '('; null without them."""
    ua = _c(ua)
    rest = F.substr(ua, F.instr(ua, "(") + 1)
    close_pos = F.instr(rest, ")")
    return F.when((F.instr(ua, "(") > 0) & (close_pos > 0), F.substr(rest, close_pos + 1))


def char_entropy(text: Column | str) -> Column:
    """Shannon entropy, in bits, of the code-point distribution of the text.

    H = log2 N - sum(n_c log2 n_c) / N over the distinct code points c. The characters are
    sorted, and each run of equal ones gives one n_c, so the cost does not depend on how
    varied the text is, and the row never leaves its task. Empty text gives 0 and null
    gives null.
    """
    t = _c(text)
    n = F.length(t)
    in_order = F.array_join(F.array_sort(F.split(t, "")), "")
    runs = F.regexp_extract_all(in_order, F.lit(r"(?s)(.)\1*"), F.lit(0))
    nlogn = F.aggregate(runs, F.lit(0.0), lambda acc, run: acc + F.length(run) * F.log2(F.length(run)))
    return F.when(n == 0, F.lit(0.0)).otherwise(F.log2(n) - nlogn / n)


def filler_hits(text: Column | str, markers: list[str] | None = None) -> Column:
    """Number of markers occurring as substrings of the lower-cased text, each once."""
    low = F.lower(_c(text))
    hits = [low.contains(m).cast("int") for m in (markers or FILLER_MARKERS)]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def trigrams(text: Column | str) -> Column:
    """All overlapping three-character substrings of the lower-cased text, in order.

    One regex pass: a zero-width lookahead at every position captures the next three
    code points. A gram may not start with a low surrogate, which skips the positions
    inside a surrogate pair (characters outside the basic plane) where the regex
    engine would otherwise also stop. Text
    shorter than three characters gives an empty array; null gives null.
    """
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TRIGRAM_PATTERN), 1)


# Zero-width match at every code-point boundary, capturing the next three code points.
TRIGRAM_PATTERN = r"(?s)(?=([^\x{DC00}-\x{DFFF}].{2}))"


def city_part_sql(location: str = "geo_location") -> str:
    """:func:`city_part` as DuckDB SQL (for reference queries)."""
    return f"split_part({location}, ', ', 1)"


def state_part_sql(location: str = "geo_location") -> str:
    """:func:`state_part` as DuckDB SQL (for reference queries)."""
    return f"string_split({location}, ', ')[2]"
