"""Sort keys that let a single ``min``/``min_by`` aggregate pick a row.

Choosing one row per key with ``min_by`` instead of ``row_number()`` over a window
lets Spark aggregate partially on the map side, so a key that holds a large share
of the rows never has to be sorted inside one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds per day, hour and minute.
_DAY, _HOUR, _MINUTE = 86_400_000_000, 3_600_000_000, 60_000_000


def ntz_literal(moment: datetime.datetime | datetime.date) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock time ``moment``.

    Built from text, so neither the Python process's nor the session's time zone
    shifts it.
    """
    if not isinstance(moment, datetime.datetime):
        moment = datetime.datetime.combine(moment, datetime.time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _micros_of_minute(ts: Column) -> Column:
    return (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock time.

    Computed from the date and clock fields, so no time zone takes part: a time inside
    a daylight-saving gap of the session's zone keeps its place in the order.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * _DAY
        + F.hour(ts).cast("bigint") * _HOUR
        + F.minute(ts).cast("bigint") * _MINUTE
        + _micros_of_minute(ts)
    )


def from_epoch_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ wall-clock time that ``epoch_micros`` gives as ``micros``."""
    days = F.floor(micros / _DAY).cast("int")
    seconds = (F.pmod(micros, F.lit(_DAY)).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return ntz_literal(datetime.date(1970, 1, 1)) + F.make_dt_interval(days, secs=seconds)


def wall_clock_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, without any time zone."""
    fraction = F.lpad((_micros_of_minute(ts) % 1_000_000).cast("string"), 6, "0")
    return F.concat(F.substring(ts.cast("string"), 1, 19), F.lit("."), fraction)


def ascending_nulls_last_key(*cols: Column) -> list[Column]:
    """Struct fields that order ``cols`` ascending with NULL after every value."""
    parts: list[Column] = []
    for c in cols:
        parts += [c.isNull(), c]
    return parts


def latest_first_key(ts: Column, *ties: Column) -> Column:
    """A struct whose minimum is the latest row.

    The greatest ``ts`` comes first and a NULL ``ts`` counts as later than any
    timestamp; ties go to the smallest ``ties`` values in order, NULL last.
    """
    return F.struct(ts.isNotNull(), -epoch_micros(ts), *ascending_nulls_last_key(*ties))
