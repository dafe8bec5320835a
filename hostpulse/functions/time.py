"""Epoch-second buckets and the day-first ``d/m/Y H:M`` bounds of range reports.

Times are Unix seconds in UTC. Bucketing is exact integer arithmetic, so the
session time zone never plays a part: ``ts - pmod(ts, 60)`` floors towards
negative infinity (-1 gives -60), which integer division would not.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostpulse.functions._cols import as_col

# d/m/Y H:M with one or two digits for day, month, hour and minute and a
# four-digit year; white space separates date and time.
DMY_HM_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})$"
_DMY_HM = re.compile(DMY_HM_PATTERN, re.ASCII)
_EDGE_SPACE = r"^\s+|\s+$"


def floor_to(c: Column | str, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    col = as_col(c)
    return col - F.pmod(col, F.lit(step))


def minute_start(c: Column | str) -> Column:
    """Start of the minute holding epoch second ``c``."""
    return floor_to(c, 60)


def parse_dmy_hm(text: Column | str) -> Column:
    """Epoch seconds (BIGINT) of UTC ``d/m/Y H:M`` text, or NULL when the text is
    malformed or names an impossible date or time. Surrounding white space is
    ignored."""
    s = F.regexp_replace(as_col(text), _EDGE_SPACE, "")
    part = [F.regexp_extract(s, DMY_HM_PATTERN, i).try_cast("int") for i in range(1, 6)]
    day, month, year, hour, minute = part
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    seconds = (
        F.unix_date(F.to_date(stamp)).cast("bigint") * 86400
        + hour.cast("bigint") * 3600
        + minute.cast("bigint") * 60
    )
    return F.when(s.rlike(DMY_HM_PATTERN) & stamp.isNotNull(), seconds)


def parse_bound(text: str) -> int:
    """Driver-side twin of :func:`parse_dmy_hm` for literal report bounds.

    Raises ``ValueError`` for malformed text or an impossible date."""
    if not isinstance(text, str):
        raise ValueError(f"range bound must be d/m/Y H:M text, got {text!r}")
    match = _DMY_HM.match(text.strip(" \t\n\r\f\v"))
    if match is None:
        raise ValueError(f"malformed range bound {text!r}; expected d/m/Y H:M")
    day, month, year, hour, minute = (int(g) for g in match.groups())
    try:
        moment = datetime(year, month, day, hour, minute, tzinfo=timezone.utc)
    except ValueError as err:
        raise ValueError(f"impossible date or time in range bound {text!r}") from err
    return int(moment.timestamp())


def resolve_bound(bound: int | str) -> int:
    """Epoch seconds of a bound given as an integer or as ``d/m/Y H:M`` text."""
    if isinstance(bound, bool):
        raise ValueError(f"invalid range bound {bound!r}")
    if isinstance(bound, int):
        return bound
    return parse_bound(bound)


def resolve_range(start: int | str, end: int | str) -> tuple[int, int]:
    """Validate a closed range; ``end == start`` is allowed, ``end < start`` is not."""
    lo, hi = resolve_bound(start), resolve_bound(end)
    if hi < lo:
        raise ValueError(f"range ends before it starts: {start!r} .. {end!r}")
    return lo, hi
