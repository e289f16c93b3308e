"""Tables shared between steps, and bounded samples to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import shared_folder, written

__all__ = ["BROADCAST_IDS", "bounded_sample", "id_side", "shared_folder", "written"]


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of ``key``.

    Repeated keys must be removed first, or the bound does not hold. The
    choice is the same in every run and on every executor.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
                    < int(1_000_000 * rows / total))


#: Ids sent whole to every executor, at most (8 bytes each, about 40 MB as a hash table).
BROADCAST_IDS = 1_000_000


def id_side(ids: DataFrame) -> DataFrame:
    """Distinct ids to filter large rows by: broadcast when counted to be few, else joined by a shuffle."""
    ids = written(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
