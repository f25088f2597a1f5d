"""Column-level helpers.

Bureau numbers and dates arrive as text with ``''`` as well as NULL.  Under
ANSI SQL a plain cast of such text raises, so every read of a text number or
date goes through one of the lenient parsers here, which turn blank and
unreadable text into NULL and leave the caller to pick a default.
All helpers return ``Column`` expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """``''`` becomes NULL; other values are kept."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: ColumnLike) -> Column:
    """True for NULL or ``''`` (never NULL itself)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_whole(c: ColumnLike) -> Column:
    """Text to a whole number (bigint); NULL when blank or unreadable.

    Integral text is read exactly; text with a fractional part is rounded half
    away from zero, so ``'12.50'`` reads as 13.
    """
    c = _col(c)
    as_long = c.try_cast("bigint")
    as_dec = F.round(c.try_cast("decimal(38,6)"), 0).try_cast("bigint")
    return F.coalesce(as_long, as_dec)


def parse_decimal(c: ColumnLike, precision: int = 38, scale: int = 9) -> Column:
    """Text to an exact decimal; NULL when blank or unreadable."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_double(c: ColumnLike) -> Column:
    """Text to a double; NULL when blank, unreadable or NaN."""
    v = _col(c).try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def parse_iso_date(c: ColumnLike) -> Column:
    """Text ``YYYY-MM-DD`` to a date; NULL for anything that is not a calendar date."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def day_of(c: ColumnLike) -> Column:
    """The calendar day of a timestamp (no zone shift: timestamps are wall-clock)."""
    return F.to_date(_col(c))


def month_diff(end: ColumnLike, start: ColumnLike) -> Column:
    """Signed number of calendar-month boundaries crossed from ``start`` to ``end``."""
    e, s = _col(end), _col(start)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def safe_divide(num: ColumnLike, den: ColumnLike) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def log_ratio(a: ColumnLike, b: ColumnLike) -> Column:
    """ln(a / b) with the limits made explicit: +inf when only b is 0,
    -inf when only a is 0, NULL when both are 0."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return (
        F.when((a == 0) & (b == 0), F.lit(None).cast("double"))
        .when(b == 0, F.lit(float("inf")))
        .when(a == 0, F.lit(float("-inf")))
        .otherwise(F.ln(a / b))
    )


def percent_text(ratio: ColumnLike) -> Column:
    """A ratio as percent text with two decimals, rounded half to even: 0.09871 -> '9.87%'."""
    pct = F.bround(_col(ratio).cast("decimal(38,12)") * 100, 2)
    return F.when(pct.isNotNull(), F.concat(pct.cast("decimal(38,2)").cast("string"), F.lit("%")))


def fixed_decimals(c: ColumnLike, decimals: int = 2) -> Column:
    """A number printed with a fixed number of decimals after rounding half to even."""
    return F.bround(_col(c).cast("decimal(38,12)"), decimals).cast(f"decimal(38,{decimals})").cast("string")


def strip_code_prefix(c: ColumnLike) -> Column:
    """Drops a leading industry code: digits, optional spaces, a dash, optional spaces."""
    return F.regexp_replace(_col(c), r"^\d+\s*-\s*", "")


def concat_key(*cols: ColumnLike, sep: str = "") -> Column:
    """Concatenation of the parts as text; NULL when any part is NULL."""
    parts = [_col(c).cast("string") for c in cols]
    if sep:
        joined: list[Column] = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        parts = joined
    return F.concat(*parts)


def loan_product(reloan_flag: ColumnLike = "reloan_flag", loantype: ColumnLike = "loantype",
                 new_loan_type: ColumnLike = "new_loan_type") -> Column:
    """'Reloan' for a repeat loan that is not a Flex-up top-up, else the product name.

    A NULL ``loantype`` is never a reloan.
    """
    lt = _col(loantype)
    return F.when(
        (_col(reloan_flag) == 1) & lt.isNotNull() & (lt != F.lit("FLEXUP")), F.lit("Reloan")
    ).otherwise(_col(new_loan_type))


_NAME_DROP = re.compile(r"\s+")


def sanitize_name(value: str) -> str:
    """A category value made safe as a column name: whitespace goes, ``/`` and ``-`` become ``_``."""
    return _NAME_DROP.sub("", value).replace("/", "_").replace("-", "_")
