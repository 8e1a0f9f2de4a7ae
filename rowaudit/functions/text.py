"""Text helpers: title case, the first integer in a text, and text that is one number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Only a space starts a word: ``mary-jane o'NEIL`` -> ``Mary-jane O'neil``.
    """
    return F.initcap(_col(c))


def first_integer(c: Column | str) -> Column:
    """Integer value of the first run of ASCII digits: ``10 days`` -> 10, ``-5`` -> 5,
    ``1.5 days`` -> 1.  NULL when there is no digit or the run overflows an int."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def whole_number(c: Column | str) -> Column:
    """Text that is one decimal number, read as an int without its decimals: `` 2.0 `` -> 2.

    Spaces around it are ignored; any other text gives NULL.
    """
    return F.regexp_extract(_col(c), r"\A *([+-]?[0-9]+)(?:\.[0-9]*)? *\z", 1).try_cast("int")
