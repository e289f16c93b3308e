"""Swap natural values for surrogate keys (star lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .members import canonical_members, null_safe_match


def lookup_key(rows: DataFrame, dim: DataFrame, key: str, natural_key: tuple[str, ...],
               drop_natural: bool = True, how: str = "left", null_safe: bool = True) -> DataFrame:
    """Attach the dimension key of each row's member, matching NULL-safely.

    The dimension is reduced to one row per member first (its smallest key),
    so a member stored twice never duplicates fact rows. Spark chooses the
    join strategy: a small dimension is broadcast once its size is known,
    a large one is shuffled, and skewed keys are split by adaptive execution.
    """
    canon = canonical_members(dim, key, natural_key).alias("d")
    joined = rows.alias("r").join(canon, null_safe_match("r", "d", natural_key, null_safe), how)
    keep = [F.col(f"r.{c}") for c in rows.columns if not (drop_natural and c in natural_key)]
    return joined.select(*keep, F.col(f"d.{key}").alias(key))
