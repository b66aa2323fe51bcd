"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: space, tab, line feed,
# vertical tab, form feed and carriage return.
_SPACE_CHARS = " \t\n\x0b\x0c\r"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(c) -> Column:
    """Remove surrounding white space (``trim`` alone leaves tabs)."""
    return F.btrim(col_(c), F.lit(_SPACE_CHARS))


def utc_time(seconds) -> Column:
    """Epoch seconds as the date and time in UTC, whatever the session's time zone."""
    none = F.lit(0)
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        none, none, none, col_(seconds).cast("decimal(18, 6)"))


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, halves to even on the binary value.

    ``round`` rounds halves up and ``bround`` works on the decimal text;
    scaling and ``rint`` gives the behaviour of NumPy-style rounding.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def round9(c) -> Column:
    """Score rounded to 9 places, the ordering key that makes ties stable."""
    return round_half_even(c, 9)


def text_to_double(c) -> Column:
    """Parse stripped decimal text as a double; anything else gives null.

    The cast alone would also take Java suffixes and hexadecimals (``4d``, ``0x1p1``).
    """
    text = strip(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_finite(c) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), None).otherwise(c)


def minmax(c, lo, hi, constant_value: float) -> Column:
    """(c - lo) / (hi - lo); ``constant_value`` when hi equals lo."""
    c, lo, hi = col_(c), col_(lo), col_(hi)
    return F.when(hi == lo, F.lit(constant_value)).otherwise((c - lo) / (hi - lo))


def clip(c, lo, hi) -> Column:
    """Clip with null-safe bounds (``least``/``greatest`` skip nulls)."""
    c, lo, hi = col_(c), col_(lo), col_(hi)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, lo), hi))


def band(score, labels=("Very High", "High", "Medium", "Low", "Very Low"),
         cuts=(0.8, 0.6, 0.4, 0.2)) -> Column:
    """Five-step label of a score at 0.8 / 0.6 / 0.4 / 0.2."""
    s = col_(score)
    expr = F.when(s >= cuts[0], labels[0])
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(s >= cut, label)
    return expr.otherwise(labels[-1])


def unit_length(arr: Column | str) -> Column:
    """A vector divided by its length, which is worked out once and not again for every number."""
    vector = col_(arr)
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    both = F.array(F.struct(vector.alias("x"), length.alias("length")))
    return F.transform(both, lambda v: F.transform(v["x"], lambda x: x / v["length"]))[0]
