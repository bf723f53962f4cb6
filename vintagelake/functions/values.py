"""Column expressions for observation values.

Spark's own string-to-double cast is too lenient for observation text (it
accepts ``"1d"``, ``"0x1p3"`` and surrounding blanks), and Spark orders NaN
above every number, so ``NaN > x`` is true.  The helpers below state the
parsing rule and the comparisons the analytics need explicitly, all as
built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional ASCII sign, digits with an optional fraction or a
# bare fraction, then an optional exponent; or, in any case, not-a-number or an
# infinity with an optional sign.  Nothing else, not even blanks.
NUMBER_TEXT = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\z"

MISSING_MARKER = "."


def parses(text: Column) -> Column:
    """True when the text is a number by the rule above (NULL for NULL).
    ``\\d`` matches ASCII digits only."""
    return text.rlike(NUMBER_TEXT)


def to_double(text: Column) -> Column:
    """The double a text accepted by :func:`parses` denotes: Java's correctly
    rounded parse, so ``"3.7"`` and ``"3.70"`` give the same value.  Spark's
    cast reads every accepted form except a sign before NaN."""
    return F.when(F.lower(text).isin("-nan", "+nan"), F.lit(float("nan"))).otherwise(text.try_cast("double"))


def parse_value(text: Column) -> Column:
    """The double that an observation's value text denotes, or NULL when the
    text is not a number.  To drop the rows that do not parse, filter on
    :func:`parses` and then apply :func:`to_double`, so each text is matched
    only once."""
    return F.when(parses(text), to_double(text))


def normalized(value: Column) -> Column:
    """The value with negative zero turned into zero, so that 0 and -0 group,
    count and compare as one value.  (Spark already treats all NaNs as one.)"""
    return value + F.lit(0.0)


def same_value(a: Column, b: Column) -> Column:
    """Exact equality of two doubles where NULL equals NULL and NaN equals NaN."""
    return a.eqNullSafe(b)


def is_number(value: Column) -> Column:
    """True for a non-NULL value that is not NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """True for a value that is neither NaN nor infinite (NULL for NULL)."""
    return F.abs(value) < F.lit(float("inf"))


def greater(a: Column, b: Column) -> Column:
    """``a > b`` as an ordinary number comparison: false when either side is
    NULL or NaN (Spark would otherwise rank NaN above every number)."""
    return F.coalesce(is_number(a) & is_number(b) & (a > b), F.lit(False))


def less(a: Column, b: Column) -> Column:
    """``a < b``, false when either side is NULL or NaN."""
    return F.coalesce(is_number(a) & is_number(b) & (a < b), F.lit(False))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_cents(value: Column) -> Column:
    """Round to two decimals: the integer nearest to ``value * 100``, halves
    away from zero, divided by 100.  NaN and the infinities pass through."""
    return F.round(value * F.lit(100.0), 0) / F.lit(100.0)


def percent_change(current: Column, prior: Column) -> Column:
    """``(current - prior) / |prior| * 100`` rounded to cents; NULL when the
    prior value is zero."""
    return F.when(prior != F.lit(0.0),
                  round_cents((current - prior) / F.abs(prior) * F.lit(100.0)))
