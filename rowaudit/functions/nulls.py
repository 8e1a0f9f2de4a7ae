"""Missing-value tokens.

Source exports write a missing value either as SQL NULL or as one of a few text
tokens.  The test is exact and case-sensitive after removing leading and trailing
spaces (not tabs); values that are kept keep their padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Text that stands for a missing value in the exports, compared after trimming spaces.
NULL_TOKENS = ["null", "NULL", "Null", "", "NaN", "nan"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """True when the value, spaces trimmed, is one of ``tokens``; NULL for NULL input."""
    return F.trim(_col(c)).isin(*tokens)


def null_token_kind(c: Column | str) -> Column:
    """Classify a raw string: 'SQL' for NULL, the token it matches ('EMPTY' for ''),
    or NULL for an ordinary value."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c.isNull(), F.lit("SQL"))
        .when(t == "", F.lit("EMPTY"))
        .when(t.isin(*[x for x in NULL_TOKENS if x]), t)
    )


def normalize_nulls(df: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Turn null tokens into NULL in every string column, in a single projection."""
    return df.select(
        *[
            F.when(~is_null_token(F.col(f"`{f.name}`"), tokens), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def normalize_nulls_any_type(df: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Like :func:`normalize_nulls`, and also turn floating NaN into NULL.

    Used by profiling, which reads typed columns: a NaN is not a value to count.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            out.append(F.when(~is_null_token(c, tokens), c).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            out.append(c.alias(f.name))
    return df.select(*out)
