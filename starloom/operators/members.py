"""Dimension membership: which batch members are new, and each member's canonical key.

Members are compared NULL-safely on their natural key. Array attributes are
compared as multisets by sorting both sides, so a stored list written in
another order still matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import sort_items


def null_safe_match(left: str, right: str, cols: tuple[str, ...] | list[str],
                    null_safe: bool = True) -> Column:
    """``left.c <=> right.c`` for every column, joined with AND.

    With ``null_safe=False`` plain ``=`` is used, under which a member with a
    NULL attribute matches nothing.
    """
    def eq(c: str) -> Column:
        a, b = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        return a.eqNullSafe(b) if null_safe else a == b
    return reduce(lambda x, y: x & y, [eq(c) for c in cols])


def canonical_arrays(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Sort the array columns among ``cols`` so arrays compare as multisets."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in cols:
        if isinstance(types.get(c), T.ArrayType):
            out = out.withColumn(c, sort_items(c))
    return out


def distinct_members(members: DataFrame, natural_key: tuple[str, ...]) -> DataFrame:
    """One row per natural key; derived columns follow the key, so any row will do."""
    return members.dropDuplicates(list(natural_key))


def new_members(members: DataFrame, stored: DataFrame, natural_key: tuple[str, ...],
                null_safe: bool = True) -> DataFrame:
    """Distinct batch members equal to no stored member (NULL-safe anti join by default).

    The batch side is de-duplicated first, which also removes key skew: each
    member appears once whatever share of the batch it holds.
    """
    batch = distinct_members(members, natural_key).alias("b")
    known = canonical_arrays(stored.select(*natural_key), natural_key).alias("s")
    return batch.join(known, null_safe_match("b", "s", natural_key, null_safe), "left_anti")


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows found in exactly one of two inputs, each made distinct first.

    One aggregate over the tagged union: a row kept by exactly one side has
    one distinct side tag.
    """
    cols = a.columns
    tagged = (a.distinct().withColumn("_side", F.lit(1))
              .unionByName(b.select(*cols).distinct().withColumn("_side", F.lit(2))))
    return (tagged.groupBy(*cols).agg(F.count("*").alias("_n"))
            .where(F.col("_n") == 1).select(*cols))


def canonical_members(dim: DataFrame, key: str, natural_key: tuple[str, ...]) -> DataFrame:
    """One row per member: its natural key and the smallest key it is stored under."""
    return (canonical_arrays(dim.select(key, *natural_key), natural_key)
            .groupBy(*natural_key).agg(F.min(key).alias(key)))


def key_to_canonical(dim: DataFrame, key: str, natural_key: tuple[str, ...],
                     canonical: str = "canonical_key") -> DataFrame:
    """Map every stored key to its member's canonical key (the member's smallest key).

    Members stored twice under different keys then compare equal by key. A key
    repeated in the dimension yields repeated rows; callers that need one row
    per key make their result distinct.
    """
    by_member = Window.partitionBy(*natural_key)
    return (canonical_arrays(dim.select(key, *natural_key), natural_key)
            .select(F.col(key), F.min(key).over(by_member).alias(canonical))
            .where(F.col(key).isNotNull()))
