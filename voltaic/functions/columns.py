"""Column helpers shared by the operators.

All of them build Catalyst expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around free text: ASCII white space and the
# ideographic space U+3000 that Japanese input methods type.
EDGE_SPACE = r"^[\s\x{3000}]+|[\s\x{3000}]+$"
# Plain ASCII white space (spaces, tabs, newlines) around model replies.
EDGE_ASCII_SPACE = r"^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str, pattern: str = EDGE_SPACE) -> Column:
    """Remove leading and trailing white space, keeping inner spaces."""
    return F.regexp_replace(col(c), pattern, "")


def is_filled(c: Column | str) -> Column:
    """True when the text is non-null and non-empty."""
    c = col(c)
    return c.isNotNull() & (F.length(c) > 0)


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def zero_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(0))


def valid_battery(c: Column | str = "battery_pct") -> Column:
    """The silver rule: battery level present and within 0..100 inclusive."""
    c = col(c)
    return c.isNotNull() & c.between(0, 100)


def as_double_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as doubles; null when either is null or den is zero."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def decimal_lit(value: float | str | Decimal) -> Column:
    """An exact decimal literal, so money arithmetic never goes through doubles."""
    return F.lit(Decimal(str(value)))


def flat_cost(tokens: Column | str, usd_per_token: float | str | Decimal) -> Column:
    """tokens * rate as an exact decimal."""
    return col(tokens).cast("decimal(20,0)") * decimal_lit(usd_per_token)


def round_to_double(c: Column | str, places: int) -> Column:
    """Round half away from zero, then return a double.

    Spark rounds decimals exactly and doubles on their shortest decimal
    form, so 46.15 becomes 46.2 and -2.5 becomes -3.
    """
    return F.round(col(c), places).cast("double")


def pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """part * 100 / whole, rounded half away from zero."""
    return F.round(F.try_divide(col(part) * F.lit(100.0), col(whole)), places)


def user_slug(email: Column | str, width: int = 20) -> Column:
    """A per-user schema name: the text before '@', with '.' and '-' as '_', cut to ``width``."""
    return F.substring(F.translate(F.substring_index(col(email), "@", 1), ".-", "__"), 1, width)


def millis_to_ts(c: Column | str) -> Column:
    return F.timestamp_millis(col(c))


def parse_timestamp(text: Column | str, fmt: str) -> Column:
    """Text to timestamp in the session zone; unparsable text gives null."""
    return F.try_to_timestamp(col(text), F.lit(fmt))
