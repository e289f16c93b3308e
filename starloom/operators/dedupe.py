"""Collapse rows repeated on a declared grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_grain(df: DataFrame, grain: list[str], key: str,
                   measures: dict[str, Column] | None = None,
                   copies: str | None = "copies") -> DataFrame:
    """One row per grain value (NULL equal to NULL): the grain, one of the keys, the measures.

    The aggregation is partial on the map side, so repeated grains are merged
    before the shuffle.
    """
    aggs = [F.min(key).alias(key)]
    aggs += [expr.alias(name) for name, expr in (measures or {}).items()]
    if copies:
        aggs.append(F.count("*").alias(copies))
    return df.groupBy(*grain).agg(*aggs)
