"""Parse timestamps and compute elapsed time independently of the session time zone.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestampdiff`` convert such values
through the session time zone, where a daylight-saving gap shifts them, so neither is used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import InputError

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Validates the format only; the cast rejects invalid dates, times and offsets.
_TIMESTAMP_PATTERN = r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|([+-]\d\d:\d\d))? *+\z"
_FORMAT_TOKENS = "YYYY|MM|DD|hh|mm|ss"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret the datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'")


def wall_clock(text: Column) -> Column:
    """Parse a timestamp as wall-clock time, discarding its offset: ``10:00:00+03:00`` stays 10:00.

    The accepted format is ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, then optionally up to six
    fractional digits and ``Z`` or an offset. Other formats and invalid dates return null.
    """
    # Stripping the common trailing Z avoids a per-row time zone lookup in the cast.
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def parse_with_format(text: Column, fmt: str) -> Column:
    """The time that the text, outer spaces aside, writes in a layout such as ``DD/MM/YYYY hh:mm``.

    ``YYYY``, ``MM`` and ``DD`` must occur; ``hh``, ``mm`` and ``ss`` may, and are otherwise 0. All are
    zero-padded, and any other character stands for itself. Other text and impossible times give null.
    """
    if not all(token in fmt for token in ("YYYY", "MM", "DD")):
        raise InputError(f"the time layout {fmt!r} lacks YYYY, MM or DD")
    pattern = re.sub(
        _FORMAT_TOKENS, lambda match: rf"\d{{{len(match[0])}}}", re.escape(fmt)
    )

    def resolve_token(token: str) -> Column:
        if not re.fullmatch(_FORMAT_TOKENS, token):
            return F.lit(token)
        return (
            F.substring(F.ltrim(text), fmt.index(token) + 1, len(token))
            if token in fmt
            else F.lit("00")
        )

    normalized = F.concat(
        *map(resolve_token, re.split(f"({_FORMAT_TOKENS})", "YYYY-MM-DD hh:mm:ss"))
    )
    return F.when(text.rlike(rf"\A *+{pattern} *+\z"), wall_clock(normalized))


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp with ``wall_clock``, falling back to the first matching format."""
    return F.coalesce(
        wall_clock(text), *(parse_with_format(text, fmt) for fmt in formats)
    )


def utc_clock(text: Column) -> Column:
    """Parse a timestamp and convert it to UTC: ``10:00:00+03:00`` gives 07:00."""
    offset_text = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    offset = F.when(~text.endswith("Z") & (offset_text != ""), offset_text).try_cast(
        "interval hour to minute"
    )
    return wall_clock(text) - F.coalesce(
        offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE")
    )


def days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, rounded down: one hour gives 0 and minus one hour gives -1."""
    seconds = F.floor((end - start).cast("decimal(18,6)")).cast("bigint")
    return F.floor(seconds / DAY_SECONDS)


def period_index(time: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counting from a Monday midnight."""
    return F.floor(
        (time - timestamp_ntz_literal(datetime.min)).cast("bigint") / period_seconds
    )


def start_of_hour(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )
