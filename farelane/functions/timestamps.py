"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Trip times are local wall-clock readings. Every expression here works on the
calendar fields of the value, so results never depend on the session time
zone (``timestampdiff`` and ``date_trunc`` on NTZ input can shift across a
daylight-saving change; these do not).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# After the 19-character 'yyyy-MM-dd HH:mm:ss' body, ISO text may carry a
# fraction and a 'Z' or numeric offset.
_SUFFIX = r"^(\.\d{1,9})?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
_OFFSET = r"([+-])(\d{2}):?(\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text, a datetime or a date."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def parse_iso_utc_sql(name: str) -> str:
    """``parse_iso_utc`` of column ``name`` as one SQL expression."""
    c = f"`{name}`"
    t = f"trim({c})"
    rest = f"substring({t}, 20, 64)"
    off = r"'([+-])(\\d{2}):?(\\d{2})?$'"
    frac = fr"regexp_extract({rest}, '^\\.(\\d{{1,9}})', 1)"
    micros = f"coalesce(try_cast(rpad(substring({frac}, 1, 6), 6, '0') AS INT), 0)"
    sign = f"(CASE WHEN regexp_extract({rest}, {off}, 1) = '-' THEN -1 ELSE 1 END)"
    minutes = (f"{sign} * (coalesce(try_cast(regexp_extract({rest}, {off}, 2) AS INT), 0) * 60 + "
               f"coalesce(try_cast(regexp_extract({rest}, {off}, 3) AS INT), 0))")
    base = f"try_cast(replace(substring({t}, 1, 19), 'T', ' ') AS TIMESTAMP_NTZ)"
    suffix_ok = fr"{rest} RLIKE '^(\\.\\d{{1,9}})?(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)?$'"

    def shape(x: str) -> str:
        return (f"length({x}) >= 19 AND substring({x}, 5, 1) = '-' AND substring({x}, 8, 1) = '-' AND "
                f"substring({x}, 11, 1) IN (' ', 'T') AND substring({x}, 14, 1) = ':' AND "
                f"substring({x}, 17, 1) = ':'")
    return (
        f"CASE WHEN length({c}) = 19 AND {shape(c)} THEN try_cast({c} AS TIMESTAMP_NTZ) "
        f"WHEN {shape(t)} THEN (CASE WHEN {rest} = '' THEN {base} "
        f"WHEN {suffix_ok} THEN {base} + make_dt_interval(0, 0, -({minutes}), "
        f"CAST({micros} / 1000000 AS DECIMAL(18, 6))) END) END"
    )


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ISO text to a UTC ``timestamp_ntz``; anything else gives NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``, an optional
    fraction and an optional ``Z`` or numeric offset, which is applied so the
    result is the UTC reading; a fraction is kept to the microsecond. Empty,
    ``n/a`` and malformed text give NULL. The plain form is checked by fixed
    positions and a cast; only text with a suffix goes through regexes.
    """
    if isinstance(text, str):
        # One expression string: the plan is built in a single call.
        return F.expr(parse_iso_utc_sql(text))
    raw = _col(text)
    # Plain 'yyyy-MM-dd HH:mm:ss' (or with 'T'): fixed positions and a cast.
    plain = (
        (F.length(raw) == 19)
        & (F.substring(raw, 5, 1) == "-")
        & (F.substring(raw, 8, 1) == "-")
        & F.substring(raw, 11, 1).isin(" ", "T")
        & (F.substring(raw, 14, 1) == ":")
        & (F.substring(raw, 17, 1) == ":")
    )
    t = F.trim(raw)
    body = F.substring(t, 1, 19)
    rest = F.substring(t, 20, 64)
    shape = (
        (F.length(body) == 19)
        & (F.substring(body, 5, 1) == "-")
        & (F.substring(body, 8, 1) == "-")
        & F.substring(body, 11, 1).isin(" ", "T")
        & (F.substring(body, 14, 1) == ":")
        & (F.substring(body, 17, 1) == ":")
    )
    base = F.regexp_replace(body, "T", " ").try_cast("timestamp_ntz")
    frac = F.regexp_extract(rest, r"^\.(\d{1,9})", 1)
    micros = F.coalesce(F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("int"), F.lit(0))
    sign = F.when(F.regexp_extract(rest, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_min = sign * (
        F.coalesce(F.regexp_extract(rest, _OFFSET, 2).try_cast("int"), F.lit(0)) * 60
        + F.coalesce(F.regexp_extract(rest, _OFFSET, 3).try_cast("int"), F.lit(0))
    )
    with_suffix = F.when(
        rest.rlike(_SUFFIX),
        base
        + F.make_dt_interval(F.lit(0), F.lit(0), -off_min, (micros / F.lit(1000000)).cast("decimal(18,6)")),
    )
    return F.when(plain, raw.try_cast("timestamp_ntz")).otherwise(
        F.when(shape, F.when(rest == "", base).otherwise(with_suffix)))


def whole_seconds(ts: Column | str) -> Column:
    """Drop the fractional seconds of a ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def _minute_number(c: Column) -> Column:
    return F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minutes between two wall-clock times, each floored to the minute.

    10:00:59 to 10:01:00 is one minute; the result may be zero or negative
    and is NULL when either side is NULL.
    """
    return (_minute_number(_col(end)) - _minute_number(_col(start))).cast("long")


def wall_seconds(ts: Column | str) -> Column:
    """Whole seconds of a wall-clock time since 1970-01-01 00:00:00 on the same clock."""
    c = _col(ts)
    return _minute_number(c) * 60 + F.second(c)


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")
