"""Two readings of a yes/no text flag.

The exports spell flags in many ways (``true``, ``TRUE``, ``1``, ``yes``, ``maybe``...).
The member table's deleted flag is read leniently; the reward log's grant flag is read
strictly, and the two readings disagree on values such as ``1`` and ``yes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted by the lenient reading, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_bool(c: Column | str) -> Column:
    """true/t/yes/y/1 -> true, false/f/no/n/0 -> false, anything else or NULL -> NULL.

    White space around the value and letter case are ignored.
    """
    t = F.lower(F.trim(_col(c).cast("string"), F.lit(" \t\n\r\f\u000b")))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def strict_true(c: Column | str) -> Column:
    """True only when the upper-cased text is exactly TRUE; NULL stays NULL."""
    return F.upper(_col(c).cast("string")) == F.lit("TRUE")
