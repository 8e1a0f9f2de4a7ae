"""Ordered business rules: a verdict from the valid patterns, a reason from the invalid.

A rule is a named boolean Column.  Unknown (NULL) counts as false.  The verdict is true
when any valid rule holds; the invalid rules never change it, they only name the reason
of an invalid row, the first matching one in the given order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    condition: Column
    message: str | None = None


def holds(c: Column) -> Column:
    """The rule's condition with unknown read as false."""
    return F.coalesce(c, F.lit(False))


def verdict(valid_rules: list[Rule]) -> Column:
    """True when any valid rule holds; never NULL."""
    return reduce(lambda a, b: a | b, [holds(r.condition) for r in valid_rules])


def first_reason(is_valid: Column, invalid_rules: list[Rule], fallback: str) -> Column:
    """NULL for a valid row, else the message of the first invalid rule that holds."""
    expr = F.when(is_valid, F.lit(None).cast("string"))
    for r in invalid_rules:
        expr = expr.when(holds(r.condition), F.lit(r.message))
    return expr.otherwise(F.lit(fallback))


def first_code(rules: list[Rule], fallback: str) -> Column:
    """Code of the first rule that holds, in order, else ``fallback``."""
    expr = None
    for r in rules:
        expr = F.when(holds(r.condition), F.lit(r.code)) if expr is None else expr.when(holds(r.condition), F.lit(r.code))
    return expr.otherwise(F.lit(fallback))
