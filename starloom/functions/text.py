"""Text and array normalisation applied to dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def fill_unknown(col: Column | str, default: str = UNKNOWN) -> Column:
    """Replace NULL with a default label; other values are kept exactly."""
    return F.coalesce(_col(col), F.lit(default))


def proper_case(col: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Only spaces start a word, so ``mary-ann`` becomes ``Mary-ann``; spaces are kept.
    """
    return F.initcap(_col(col))


def join_words(*cols: Column | str) -> Column:
    """Join values with one space, skipping NULLs; all NULL gives ''."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def sort_items(col: Column | str) -> Column:
    """Sort an array ascending by code point with NULL items last.

    A sorted array is the canonical form of a multiset, so two lists that hold
    the same items in any order compare equal after sorting. NULL stays NULL.
    """
    return F.array_sort(_col(col))


def sort_items_nulls_first(col: Column | str) -> Column:
    """Sort an array ascending with NULL items first (``sort_array``).

    Kept for reading tables written with this order; a key built from one
    order never matches a key built from the other when an item is NULL, so
    the loaders always use :func:`sort_items`.
    """
    return F.sort_array(_col(col), asc=True)


def trimmed_lower(col: Column | str) -> Column:
    """Strip surrounding spaces and lower-case, for spotting spelling variants."""
    return F.lower(F.trim(_col(col)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
