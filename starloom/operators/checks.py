"""Integrity checks for a star stored as plain files, which enforce no constraint.

Each check returns the violations as rows. Every check scans each table once;
checks over several tables union small per-table results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows ``(table_name, column_name, nulls)`` for every column, zeros included.

    A NULL array counts; NULL items inside an array do not.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(counts.unpivot([], df.columns, "column_name", "nulls")
                     .select(F.lit(name).alias("table_name"), "column_name", "nulls"))
    return _union(parts)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL values of each table's first column: ``(table_name, key_value, occurrences)``."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")).count()
        parts.append(counted.where((F.col("count") >= 2) | F.col("key_value").isNull())
                     .select(F.lit(name).alias("table_name"), "key_value",
                             F.col("count").alias("occurrences")))
    return _union(parts)


def grain_violations(df: DataFrame, grain: list[str]) -> DataFrame:
    """Grain values carried by two or more rows (NULL equal to NULL), with their count."""
    return (df.groupBy(*grain).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def orphan_keys(fact: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign-key values absent from their dimension: ``(column_name, key_value, rows)``.

    ``references`` maps a fact column to the dimension it refers to (its first
    column is the key). The fact's key columns are unpivoted and counted per
    value before the anti join, so the join sees each distinct value once.
    """
    cols = list(references)
    keys = (fact.select(*cols).unpivot([], cols, "column_name", "key_value")
            .where(F.col("key_value").isNotNull())
            .groupBy("column_name", "key_value").agg(F.count("*").alias("rows")))
    known = _union([dim.select(F.lit(col).alias("column_name"),
                               F.col(dim.columns[0]).alias("key_value"))
                    for col, dim in references.items()]).distinct()
    return keys.join(known, ["column_name", "key_value"], "left_anti")


def out_of_bounds(df: DataFrame, widths: dict[str, int], int_columns: tuple[str, ...]) -> dict[str, Column]:
    """Per bounded column, whether its value is too long or outside the signed 32-bit range."""
    conditions = {}
    for f in df.schema.fields:
        if f.name in int_columns and isinstance(f.dataType, (T.LongType, T.IntegerType, T.DecimalType)):
            conditions[f.name] = F.col(f.name).isNotNull() & ~F.col(f.name).between(INT32_MIN, INT32_MAX)
        elif f.name in widths and isinstance(f.dataType, T.StringType):
            conditions[f.name] = F.char_length(f.name) > widths[f.name]
    return conditions


def bound_violations(tables: dict[str, DataFrame], widths: dict[str, int],
                     int_columns: tuple[str, ...]) -> DataFrame:
    """Values longer than their text width or outside 32-bit range.

    ``widths`` maps a column name to its width in characters; columns named
    in ``int_columns`` are checked against the signed 32-bit range. Returns
    ``(table_name, column_name, violations)`` for columns with any violation.
    """
    parts = []
    for name, df in tables.items():
        conditions = out_of_bounds(df, widths, int_columns)
        if not conditions:
            continue
        counts = df.agg(*[F.count_if(bad).alias(c) for c, bad in conditions.items()])
        parts.append(counts.unpivot([], list(conditions), "column_name", "violations")
                     .where(F.col("violations") > 0)
                     .select(F.lit(name).alias("table_name"), "column_name", "violations"))
    return _union(parts)
