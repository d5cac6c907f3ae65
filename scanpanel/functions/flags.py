"""Coercion of loosely typed values into numbers and 0/1 flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as "yes" for a 0/1 flag, compared trimmed and upper-cased.
TRUE_TOKENS = ("Y", "YES", "T", "TRUE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim all white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_double(c: Column | str) -> Column:
    """Trimmed text as a double; thousands separators allowed; junk and NaN are null.

    Only plain decimal shapes are accepted, so ``1d`` or ``Infinity`` are null
    rather than numbers.
    """
    text = F.regexp_replace(trim_ws(_col(c).cast("string")), ",", "")
    shaped = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(shaped, text.try_cast("double"))


def to_flag(c: Column | str, true_tokens: Iterable[str] = TRUE_TOKENS) -> Column:
    """1 for a number above 0 or a yes-like token; anything else, null included, is 0."""
    value = lenient_double(c)
    token = F.upper(trim_ws(_col(c).cast("string")))
    return (
        F.when(value > 0, F.lit(1))
        .when(token.isin(list(true_tokens)), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def flag0(c: Column | str) -> Column:
    """A 0/1 flag whose null counts as 0: 1 when the value is above 0."""
    return F.when(_col(c) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def finite(c: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
