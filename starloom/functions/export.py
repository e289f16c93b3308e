"""Conversions for copying the star into a SQL warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_to_json(col: Column | str) -> Column:
    """Compact JSON text of an array: items in order, NULL items as null, [] kept, NULL kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c)
