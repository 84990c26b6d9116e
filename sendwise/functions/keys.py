"""Reproducible randomness keyed on row identity.

``rand(seed)`` depends on how rows are spread over partitions, so a split drawn
with it changes when the cluster or the file layout changes.  Instead every
random draw here is a pure function of (seed, purpose, key): the first 13 hex
digits of ``md5("{seed}:{salt}:{key}")`` read as an integer and divided by
2^52.  That gives 52 uniform bits in [0, 1), identical on any partitioning, and
portable to any engine with ``md5`` (DuckDB computes the same value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def keyed_uniform(key: Column | str, salt: Column | str, seed: int | Column = 42) -> Column:
    """Uniform double in [0, 1) determined by ``seed``, ``salt`` and ``key``.

    Use a different ``salt`` for every purpose (holdout, sample, fold, ...)
    so that draws for different purposes are independent.  ``key`` must be
    unique and non-null for the draw to be a uniform random permutation.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", seed_col.cast("string"), salt_col.cast("string"), key_col.cast("string"))
    hex13 = F.substring(F.md5(text), 1, 13)
    return F.conv(hex13, 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def uniform_sql(key_sql: str, salt_sql: str, seed: int = 42) -> str:
    """The same draw as DuckDB SQL text, for reference queries."""
    return (
        f"(('0x' || substr(md5('{seed}:' || {salt_sql} || ':' || CAST({key_sql} AS VARCHAR)), 1, 13))"
        f"::BIGINT / 4503599627370496::DOUBLE)"
    )
