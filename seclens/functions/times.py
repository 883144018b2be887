"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text is accepted only in exactly this shape (no padding, no fraction,
# nothing after the seconds); `\z` anchors at the true end so a trailing newline fails.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time(ts: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-less timestamp.

    Anything else, an impossible calendar time (Feb 30, hour 24) or null gives null.
    The shape is checked first because the cast alone trims spaces and accepts
    shorter forms.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.rlike(EVENT_TIME_PATTERN), ts.try_cast("timestamp_ntz"))


def time_of_day(t: Column | str) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS`` text, null for a null time."""
    return F.date_format(t, "HH:mm:ss.SSSSSS")


def with_event_time_parts(df, ts: str = "ts", prefix: str = "event_"):
    """Append ``event_time``, ``event_date`` and ``event_time_of_day``."""
    t = event_time(ts)
    return df.withColumns({
        f"{prefix}time": t,
        f"{prefix}date": F.to_date(t),
        f"{prefix}time_of_day": time_of_day(t),
    })


def event_time_sql(ts: str = "ts") -> str:
    """The same strict parse as :func:`event_time`, as DuckDB SQL (for reference queries)."""
    return (f"CASE WHEN regexp_full_match({ts}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({ts}, '%Y-%m-%d %H:%M:%S') END")
