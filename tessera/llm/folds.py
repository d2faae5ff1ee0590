"""A fixed division of documents into rows to learn from and rows held out, and samples drawn by hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def fold(doc_id: Column) -> Column:
    """Fold 0 to 3 of a document, from a checksum of its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def is_held_out(doc_id: Column) -> Column:
    """Whether no model may learn from this document; a null id is held out."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(True))


def in_sample(share: float, *values: Column | str) -> Column:
    """Whether rows with these values are in a sample of about ``share`` of all rows, however small it is."""
    highest = min(2**63 - 1, int(share * 2**64) - 2**63)
    return F.xxhash64(*values) <= F.lit(highest).cast("long")
