"""IPv4 and IPv6 address parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits and nothing else.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column | str) -> Column:
    """Dotted-quad text to its unsigned 32-bit value as a long.

    Null for null text, any other shape (spaces, IPv6, five groups) or a group above 255.
    The text is split once (repeated uses of the split are shared by subexpression
    elimination) and read with plain array access, so the whole parse compiles into
    the stage's generated code.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    groups = F.split(ip, r"\.")
    g = [F.get(groups, i).try_cast("long") for i in range(4)]
    in_range = (g[0] <= 255) & (g[1] <= 255) & (g[2] <= 255) & (g[3] <= 255)
    value = g[0] * 16777216 + g[1] * 65536 + g[2] * 256 + g[3]
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, value)


# Groups of one to four hex digits; `::` stands for the groups that are missing.
_GROUPS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"
IPV6_PATTERN = rf"^(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?\z"


def _padded_groups(groups: Column) -> Column:
    """Colon-separated groups as four hex digits each, without the colons."""
    widened = F.regexp_replace(groups, "([0-9a-f]+)", "000$1")
    return F.translate(F.regexp_replace(widened, "0*([0-9a-f]{4})(?=:|$)", "$1"), ":", "")


def ipv6_to_hex(ip: Column | str) -> Column:
    """IPv6 text to its 128 bits as 32 lower-case hex digits, which sort like the addresses.

    Takes eight groups of one to four hex digits; one `::` may stand for one or more zero groups and a dotted IPv4
    address for the last two. Null for null text and anything else (zones, brackets, prefix lengths, spaces).
    """
    ip = F.lower(F.col(ip) if isinstance(ip, str) else ip)
    tail = F.substring_index(ip, ":", -1)
    dotted = ipv4_to_long(tail)
    last_two = F.lower(F.concat(F.hex(F.shiftright(dotted, 16)), F.lit(":"), F.hex(dotted.bitwiseAND(0xFFFF))))
    text = F.when(tail.contains("."), F.concat(F.substr(ip, F.lit(1), F.length(ip) - F.length(tail)), last_two)).otherwise(ip)
    short = text.contains("::")
    left = _padded_groups(F.substring_index(text, "::", 1))
    right = F.when(short, _padded_groups(F.substring_index(text, "::", -1))).otherwise("")
    digits = F.length(left) + F.length(right)
    return F.when(text.rlike(IPV6_PATTERN) & F.when(short, digits <= 28).otherwise(digits == 32), F.concat(F.rpad(left, 32 - F.length(right), "0"), right))


def cidr_bounds(network: Column | str) -> tuple[Column, Column]:
    """First and last address of CIDR text ``a.b.c.d/p``; nulls when malformed.

    The first address is the given address with its host bits cleared.
    """
    network = F.col(network) if isinstance(network, str) else network
    addr = ipv4_to_long(F.substring_index(network, "/", 1))
    prefix = F.when(network.rlike(r"^[^/]+/[0-9]{1,2}\z"),
                    F.substring_index(network, "/", -1).try_cast("int"))
    ok = addr.isNotNull() & prefix.between(0, 32)
    size = F.pow(F.lit(2.0), F.lit(32) - prefix).cast("long")
    first = F.when(ok, addr - F.pmod(addr, size))
    last = F.when(ok, first + size - 1)
    return first, last


def ipv4_to_long_sql(ip: str) -> str:
    """The same IPv4 parse as :func:`ipv4_to_long`, as DuckDB SQL (for reference queries)."""
    parts = [f"TRY_CAST(split_part({ip}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    return (f"CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
            f"AND greatest({', '.join(parts)}) <= 255 "
            f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END")
