"""UPC code normalisation.

Raw UPC text arrives with and without leading zeros, as ``1250000123.0`` from
spreadsheet round trips, or with stray white space.  Joins use the *padded*
code: the first run of digits, left-padded with zeros to at least 11
characters and never truncated.  Product ids and manufacturer prefixes use the
padded code with its leading zeros removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPC_WIDTH = 11


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_upc(upc: Column | str, width: int = UPC_WIDTH) -> Column:
    """First digit run, zero-padded to at least ``width``; no digits gives all zeros."""
    digits = F.coalesce(F.regexp_extract(_col(upc), r"([0-9]+)", 1), F.lit(""))
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def upc_digits(upc: Column | str) -> Column:
    """The raw text with every non-digit removed (``123.0`` gives ``1230``)."""
    return F.regexp_replace(_col(upc), r"[^0-9]", "")


def strip_zeros(code: Column | str) -> Column:
    """Leading zeros removed (an all-zero code becomes the empty string)."""
    return F.regexp_replace(_col(code), r"^0+", "")


def upc_norm(upc: Column | str) -> Column:
    """Padded UPC without its leading zeros: the product id of a UPC."""
    return strip_zeros(pad_upc(upc))


def manufacturer_prefix(code: Column | str, digits: int = 5) -> Column:
    """First ``digits`` characters of a code."""
    return F.substring(_col(code), 1, digits)
