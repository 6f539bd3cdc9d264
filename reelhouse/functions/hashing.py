"""Content hashing that tells NULL from empty text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _framed(c: str) -> Column:
    """``-`` for NULL, else ``<utf8 byte length>:<value>``.

    Length-prefixing makes the concatenation unambiguous, so ``("ab", "c")``
    and ``("a", "bc")`` hash differently and NULL differs from ``''``.
    """
    v = F.col(c).cast("string")
    return F.when(v.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)
    )


def record_hash(cols: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 over the framed values of ``cols`` in order."""
    return F.sha2(F.concat(*[_framed(c) for c in cols]), 256)
