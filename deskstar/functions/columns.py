"""Scalar column functions: text normalisation, typed casts, dates, durations, business flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Characters removed by the "trim" of the SQL models: the plain space and the no-break space.
SPACE_CHARS = " \u00a0"

#: Java-regex class of Unicode white space (what Python's ``str.strip`` removes).
UNICODE_SPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

#: Price segment thresholds in USD: below 20 is economy, below 100 mid-range, the rest premium.
ECONOMY_BELOW = 20
MID_RANGE_BELOW = 100

#: Well-formed email: local part, one at sign, domain, final label of two or more ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and no-break spaces; tabs and other characters stay."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


def strip_whitespace(c: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode white space (tabs, newlines, no-break spaces, ...)."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes NULL."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def normalize_text(c: ColumnOrName, slug: bool = False) -> Column:
    """Trim and lower-case; as a slug, each space also becomes ``_`` (``men's_clothing``)."""
    out = F.lower(trim_spaces(c))
    return F.replace(out, F.lit(" "), F.lit("_")) if slug else out


def slug(c: ColumnOrName) -> Column:
    """Each space becomes ``_``; every other character is kept."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))


def typed_cast(c: ColumnOrName, type_name: str, strict: bool = False) -> Column:
    """Cast that raises on bad input (``strict``, under ANSI mode) or gives NULL."""
    return _col(c).cast(type_name) if strict else _col(c).try_cast(type_name)


def is_integer_text(c: ColumnOrName) -> Column:
    """Optional minus and digits that fit a 32-bit integer."""
    c = _col(c)
    return c.rlike(r"^-?[0-9]+\z") & c.try_cast("int").isNotNull()


def is_decimal_text(c: ColumnOrName) -> Column:
    """A plain decimal number: optional sign, digits, optional fraction."""
    return _col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")


def parse_iso_date(c: ColumnOrName) -> Column:
    """A strict ``yyyy-MM-dd`` calendar date, else NULL (``2024-02-30`` and ``15/03/2024`` fail)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse text to a timestamp; unparsable values give NULL instead of failing the job."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(_col(c))


def date_bucket(c: ColumnOrName, unit: str = "day") -> Column:
    """Truncate a date or timestamp to the first day of its ``day``, ``week`` (Monday) or ``month``."""
    return F.to_date(F.date_trunc(unit, _col(c)))


def month_text(c: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a date or timestamp, in UTC."""
    return F.date_format(_col(c), "yyyy-MM")


def date_parts(c: ColumnOrName) -> list[Column]:
    """Year, month, day, day of week (Sunday 0 to Saturday 6) and quarter of a date."""
    c = _col(c)
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        (F.dayofweek(c) - 1).alias("day_of_week"),
        F.quarter(c).alias("quarter"),
    ]


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def duration(start: ColumnOrName, end: ColumnOrName, unit: str = "hour", mode: str = "whole") -> Column:
    """Time from ``start`` to ``end`` in ``unit``.

    ``whole``: complete units elapsed, truncated toward zero (a long).
    ``boundaries``: unit boundaries crossed, both ends truncated to the unit first (a long).
    ``fraction``: fractional units (a double).
    NULL when either end is NULL.
    """
    size = MICROS[unit]
    if mode == "fraction":
        return elapsed_micros(start, end) / F.lit(float(size))
    if mode == "boundaries":
        start, end = F.date_trunc(unit, _col(start)), F.date_trunc(unit, _col(end))
    elif mode != "whole":
        raise ValueError(f"unknown duration mode {mode!r}")
    diff = elapsed_micros(start, end)
    # The remainder keeps the sign of the dividend, so this truncates toward zero, exactly.
    return ((diff - diff % F.lit(size)) / F.lit(size)).cast("long")


def price_segment(price: ColumnOrName) -> Column:
    """``economy`` below 20, ``mid-range`` below 100, else ``premium`` (NULL price too)."""
    p = _col(price)
    return (F.when(p < ECONOMY_BELOW, "economy")
            .when(p < MID_RANGE_BELOW, "mid-range")
            .otherwise("premium"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL gives 0)."""
    return F.when(condition, 1).otherwise(0).cast("int")


def safe_ratio(num: ColumnOrName, den: ColumnOrName, default=None, places: int | None = None) -> Column:
    """``num / den``, NULL (or ``default``) when the denominator is 0 or NULL, optionally rounded."""
    out = F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return round_half_up(out, places) if places is not None else out


def round_half_up(c: ColumnOrName, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)


def hash_bucket(c: ColumnOrName, n: int = 20) -> Column:
    """Stable id in 1..n from a name: first 8 hex digits of MD5 of the stripped, lower-cased name."""
    key = F.lower(strip_whitespace(c))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.when(_col(c).isNotNull(), (F.pmod(h, F.lit(n)) + 1).cast("int"))


def is_valid_email(c: ColumnOrName) -> Column:
    """True for a well-formed address, false otherwise, NULL for NULL. No trimming."""
    return _col(c).rlike(EMAIL_PATTERN)


def review_count(reviews: ColumnOrName) -> Column:
    """Number of entries in an array, 0 for NULL or empty."""
    return F.when(_col(reviews).isNull(), F.lit(0)).otherwise(F.size(_col(reviews))).cast("int")


def mean_of_field(array: ColumnOrName, field: str) -> Column:
    """Mean of a numeric field over an array of structs, ignoring NULLs; NULL when none remain."""
    vals = F.filter(F.transform(_col(array), lambda x: x[field].cast("double")), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def json_payload(*cols: ColumnOrName) -> Column:
    """A row (or the given columns) as JSON text, NULL fields written as JSON null."""
    fields = [_col(c) for c in cols] if cols else [F.col("*")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def ticket_labels(n: ColumnOrName, first: ColumnOrName, last: ColumnOrName, title: ColumnOrName) -> list[Column]:
    """Generated ticket labels: ``TKT-`` plus 6 padded digits, full name, email, titles cut to 30 and 50."""
    return [
        F.format_string("TKT-%06d", _col(n)).alias("ticket_id"),
        F.concat_ws(" ", _col(first), _col(last)).alias("customer_name"),
        F.lower(F.concat(_col(first), F.lit("."), _col(last), F.lit("@example.com"))).alias("customer_email"),
        F.substring(_col(title), 1, 30).alias("title_30"),
        F.substring(_col(title), 1, 50).alias("title_50"),
    ]


def business_flags(price: ColumnOrName, status: ColumnOrName, interactions: ColumnOrName,
                   resolved_statuses: tuple[str, ...] = ("closed",)) -> list[Column]:
    """Price segment, resolved flag (lower-cased status in ``resolved_statuses``) and complex-issue
    flag (more than 3 interactions); NULL status or interactions give 0."""
    return [
        price_segment(price).alias("price_segment"),
        flag(F.lower(_col(status)).isin(*resolved_statuses)).alias("is_resolved"),
        flag(_col(interactions) > 3).alias("is_complex_issue"),
    ]


def review_stats(array: ColumnOrName, field: str = "rating") -> list[Column]:
    """Entry count (0 for NULL or empty) and mean of ``field`` (NULL when no value) of an array of structs."""
    return [review_count(array).alias("review_count"), mean_of_field(array, field).alias(f"avg_review_{field}")]
