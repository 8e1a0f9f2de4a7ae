"""Left joins that enrich a fact table from dimensions and lookups."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    """One left join: ``table`` joined where ``fact_key`` equals ``table_key``.

    ``columns`` maps the lookup's column names to the names they get in the result.
    Spark broadcasts tables under its size threshold; for others it picks a sort-merge join
    and, with adaptive execution, splits skewed fact partitions.

    Fact rows without a key would meet in one task.  If many have none, name a column in
    ``spread_by`` that is of the key's type and deals them out.
    """

    table: DataFrame
    fact_key: Column | str
    table_key: str
    columns: dict[str, str] = field(default_factory=dict)
    spread_by: str | None = None


def enrich(fact: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """Apply the lookups in order as left outer equi-joins.  NULL keys never match.

    Each lookup side is projected to its key plus the renamed columns first, so names
    cannot clash and only the needed columns are read.
    """
    out = fact
    for i, lk in enumerate(lookups):
        k = f"_lk{i}"
        side = lk.table.select(F.col(lk.table_key).alias(k), *[F.col(a).alias(b) for a, b in lk.columns.items()])
        fk = F.col(lk.fact_key) if isinstance(lk.fact_key, str) else lk.fact_key
        same = fk == F.col(k)
        if lk.spread_by:
            # Rows are dealt by the first equality; the second keeps NULL keys from matching.
            same = (F.coalesce(fk, F.col(lk.spread_by)) == F.col(k)) & same
        out = out.join(side, same, "left").drop(k)
    return out
