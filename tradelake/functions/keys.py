"""Keys and pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_document(doc: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text exactly as given (punctuation kept, unsalted).
    NULL stays NULL; the empty string is hashed."""
    return F.sha2(doc.cast("string"), 256)


def surrogate_key(natural_key: Column) -> Column:
    """A 64-bit key that depends on the natural key alone: the first 60 bits of its SHA-256.

    Unlike a row counter it is the same in batch and streaming, on every partitioning and on a
    rerun, so equal ids always share a key.
    """
    return F.conv(F.substring(F.sha2(natural_key, 256), 1, 15), 16, 10).cast("long")
