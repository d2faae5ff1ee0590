"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Components are taken as the integers ``floor(256 * x)``, so all sums and distances are exact and the
codes are the same on any cluster. A task finds distances without squaring vector by vector: for
every dimension it lists the distinct integers that occur (a dictionary), tabulates their squared
differences to all codebook entries, and gathers and adds table rows by dictionary position.

Only the codebooks (parts x entries x part length integers) pass through the Spark driver. Each
refinement reads the vectors once and shuffles one partial sum per task, entry and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus
from tessera.sources.workspace import written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Integers beyond this (components beyond +-65536) are held at it, so that squares fit 64 bits.
LARGEST = 1 << 24
_SUMS = "slot int, dimension int, total bigint, n bigint"
_CODES = "vec_id bigint, label int, code string, error bigint"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, label)`` without null or empty vectors and those with a null, NaN or infinite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select("vec_id", "embedding", "label").where((F.size("embedding") > 0) & finite)


def whole_components(flat: np.ndarray, length: int, parts: int) -> np.ndarray:
    """Vectors of ``length`` components as rows of integers, zeros added up to a multiple of ``parts``."""
    whole = np.clip(np.floor(flat.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole.reshape(-1, length), ((0, 0), (0, -length % parts)))


def nearest_entries(whole: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, the lower index on ties.

    ``books`` is indexed by part, entry and position within the part.
    """
    parts, entries, width = books.shape
    nearest = np.empty((len(whole), parts), dtype=np.int64)
    errors = np.empty((len(whole), parts), dtype=np.int64)
    for part in range(parts):
        distances = np.zeros((len(whole), entries), dtype=np.int64)
        for position in range(width):
            values, places = np.unique(whole[:, part * width + position], return_inverse=True)
            table = np.square(values[:, None] - books[part, :, position])
            distances += table[places]
        nearest[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return nearest, errors


def _batches(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield batch, whole_components(flat, length, parts)


def _sum_parts(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """Per task: component sums and counts of the parts nearest to each entry."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width), dtype=np.int64)
        counts = np.zeros(parts * entries, dtype=np.int64)
        for _, whole in _batches(batches, length, parts):
            slots = nearest_entries(whole, books)[0] + np.arange(parts) * entries
            np.add.at(totals, slots.ravel(), whole.reshape(-1, width))
            counts += np.bincount(slots.ravel(), minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, width), pa.int32()),
                pa.array(np.tile(np.arange(width), len(used)), pa.int32()),
                pa.array(totals[used].ravel(), pa.int64()),
                pa.array(np.repeat(counts[used], width), pa.int64()),
            ],
            names=["slot", "dimension", "total", "n"],
        )

    return vectors.mapInArrow(sums, _SUMS)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[np.ndarray, int]:
    """The codebooks of usable ``vectors`` and the vector length they are for (0 if there is no vector).

    They start as the parts of the vectors with the smallest ids. Each round replaces an entry by
    the floored mean of the parts nearest to it; an entry nearest to none stays. Fewer vectors
    than ``entries`` make fewer entries. The first vector sets the length.
    """
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    length = len(first[0]["embedding"]) if first else 0
    start = [row["embedding"] for row in first if len(row["embedding"]) == length]
    if not length:
        return np.zeros((parts, 0, 0), dtype=np.int64), 0
    whole = whole_components(np.array(start).ravel(), length, parts)
    books = whole.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    alike = vectors.where(F.size("embedding") == length)
    for _ in range(rounds):
        means = _sum_parts(alike, books, length).groupBy("slot", "dimension").agg(F.sum("total").alias("t"), F.sum("n").alias("n"))
        for slot, dimension, total, n in means.collect():
            books[slot // books.shape[1], slot % books.shape[1], dimension] = total // n
    return books, length


def assign_codes(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """``(vec_id, label, code, error)`` of usable vectors of one length, by given codebooks.

    ``code`` holds two hexadecimal digits for each part, ``error`` the summed squared distances.
    """
    parts = books.shape[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _batches(batches, length, parts):
            nearest, errors = nearest_entries(whole, books)
            digits = nearest.astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return vectors.where(F.size("embedding") == length).mapInArrow(encode, _CODES)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as comma-joined decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for each usable row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. At most 256
    ``entries`` fit a code. Vectors that are null, empty or hold a null, NaN or infinite component have
    no row, nor have vectors of another length than the first one's. Repeated rows each get the same
    row. ``label_error`` sums ``error`` over rows of the same label, null being one of them. An
    empty table gives an empty result.
    """
    usable = usable_vectors(vectors)
    books, length = fit_codebooks(usable, parts, entries, rounds)
    codes = written(assign_codes(usable, books, length), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all rows of the ``embeddings`` table."""
    return compress_vectors(read_corpus(spark, folder, "embeddings"))
