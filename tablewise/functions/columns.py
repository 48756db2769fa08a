"""Column expressions shared by the cleaning jobs and the analyses.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of an id list that count as ids: ASCII digits only, after trimming.
DIGITS = r"^[0-9]+$"
# The pickup text format the couriers' devices send.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """The text without white space (blanks, tabs, line breaks) at its ends."""
    return F.btrim(col(c), F.lit(" \t\n\r\f\v"))


def is_missing(c: str | Column) -> Column:
    """True when a text is NULL or, trimmed, empty or 'null' in any case.

    Never NULL itself, so it can be negated safely.
    """
    c = col(c)
    return c.isNull() | F.lower(strip(c)).isin("", "null")


def is_delivered(cancellation: str | Column = "cancellation") -> Column:
    """A raw courier row is delivered when its cancellation text is missing."""
    return is_missing(cancellation)


def blank_if_missing(c: str | Column) -> Column:
    """'' for a missing text, else the stored text unchanged."""
    c = col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def parse_pickup(c: str | Column) -> Column:
    """The stripped text read as ``yyyy-MM-dd HH:mm:ss``; NULL when unreadable.

    The result has no time zone, so it does not depend on the session's, and
    impossible dates give NULL instead of an error.
    """
    return F.regexp_extract(strip(c), PICKUP_PATTERN, 0).try_cast("timestamp_ntz")


def starts_with_digit(c: str | Column) -> Column:
    return F.coalesce(strip(col(c)).rlike("^[0-9]"), F.lit(False))


def _after_zero(c: str | Column) -> Column:
    """The trimmed text behind a '0', which changes no number and makes any other text start with 0.

    With it a number is read by a single search.  Spark repeats a column's expression
    wherever later steps name it, so this is worked out many times a row.
    """
    return F.concat(F.lit("0"), F.coalesce(strip(c), F.lit("")))


def parse_distance(c: str | Column) -> Column:
    """Kilometres as DECIMAL(6,2): the leading number, rounded half up.

    0 when the text is missing or does not start with a digit; NULL above
    9999.99.  Only three fraction digits decide a half-up rounding to two
    places, so the fraction is cut to three before the exact decimal cast.
    """
    number = F.regexp_extract(_after_zero(c), r"^0(?:[0-9]+(?:\.[0-9]{1,3})?)?", 0)
    return number.try_cast("decimal(38,3)").try_cast("decimal(6,2)")


def parse_duration(c: str | Column) -> Column:
    """Whole minutes: the leading digits of the trimmed text; 0 when none."""
    return F.regexp_extract(_after_zero(c), "^[0-9]+", 0).try_cast("int")


def id_pieces(c: str | Column) -> Column:
    """The comma-separated pieces of an id list, trimmed, as an array."""
    return F.transform(F.split(col(c), ","), lambda p: strip(p))


def parse_ids(c: str | Column) -> Column:
    """The ids of a list: trimmed pieces of ASCII digits, in list order, repeats kept.

    Blank and junk pieces are dropped; a NULL list gives NULL.
    """
    kept = F.filter(id_pieces(c), lambda p: p.rlike(DIGITS))
    return F.filter(F.transform(kept, lambda p: p.try_cast("int")), lambda x: x.isNotNull())


def leading_int(c: str | Column) -> Column:
    """The leading integer of the trimmed text; NULL when there is none."""
    digits = F.regexp_extract(strip(col(c)), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end comes first."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a high-scale decimal, exact enough for half-up rounding.

    Integers up to 20 digits divide to 18 fraction digits, far finer than
    any two-place rounding boundary, so rounding the result is exact.
    """
    return col(num).cast("decimal(20,0)") / col(den).cast("decimal(20,0)")


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places``, as DOUBLE."""
    den = col(den)
    return F.when(den != 0, F.round(exact_ratio(num, den), places).cast("double"))


def round_decimal_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Mean of a two-place decimal from its sum and count, rounded half up."""
    cents = (col(total) * 100).cast("decimal(20,0)")
    return round_ratio(cents, col(count) * 100, places)


def speed_kmh(distance: str | Column, duration: str | Column) -> Column:
    """Kilometres per hour from km and minutes; NULL when duration is 0 or NULL."""
    return F.when(col(duration) != 0, col(distance) * 60 / col(duration))


def money_text(amount: str | Column) -> Column:
    """'$ ' followed by the amount in plain digits; NULL stays NULL."""
    return F.concat(F.lit("$ "), col(amount).cast("string"))


def revenue_base(pizza_id: str | Column = "pizza_id", classic_price: int = 12, other_price: int = 10) -> Column:
    """Base price of a pizza row: the classic type 1 costs more than any other."""
    return F.when(col(pizza_id) == 1, F.lit(classic_price)).otherwise(F.lit(other_price))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    names = F.array(*[F.lit(n) for n in ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    # element_at with a NULL index does not reliably give NULL, so guard it.
    return F.when(col(ts).isNotNull(), F.element_at(names, F.dayofweek(col(ts))))
