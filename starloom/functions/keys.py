"""Surrogate keys.

The default key is deterministic: the first 32 hex digits of SHA-256 over the
JSON text of the natural key, NULL fields written out. The same member always
gets the same key, so a retried or repeated load writes identical rows, and
``('a', NULL)`` and ``(NULL, 'a')`` get different keys. Random UUID keys are
available for callers who want them; lookups always read keys back from the
stored tables, so either kind works.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_KEY_LENGTH = 32


def hash_key(*cols: Column | str) -> Column:
    """Deterministic 32-character key over the given columns (order matters)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    doc = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return F.substring(F.sha2(doc, 256), 1, HASH_KEY_LENGTH)


def uuid_key() -> Column:
    """A random UUID per row; not repeatable, so only for one-shot loads."""
    return F.expr("uuid()")


def surrogate_key(cols: list[Column | str], mode: str = "hash") -> Column:
    """Key a row by its natural key, deterministically (``hash``) or randomly (``uuid``)."""
    if mode == "hash":
        return hash_key(*cols)
    if mode == "uuid":
        return uuid_key()
    raise ValueError(f"unknown key mode {mode!r}")
