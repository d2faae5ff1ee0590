"""Token ids of a corpus as ORC files.

Documents are sorted by id over all files, so each file and each stripe in it covers its own
range of ids. Token ids are integer lists, which ORC writes with run-length encoding. Row indexes
and Bloom filters on the document id let a reader skip stripes and row groups that
cannot hold a wanted document, and stripes are read in parallel.

Texts are sorted before they are encoded: texts are smaller to move than their token ids, and the
encoded rows go straight to the files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus, written
from tessera.llm.word_tokens import WordTokens
from tessera.sources.workspace import fresh_folder

END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
STRIPE_BYTES = 64 << 20
# Rows between two entries of the row index.
INDEX_STRIDE = 10_000
TOKEN_SCHEMA = "doc_id bigint, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_as_text: bool = False,
) -> DataFrame:
    """Encode ``docs`` into ORC files ``(doc_id, ids)`` under ``path`` and return them as read back.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library.
    ``end_id`` closes every document. Names of special tokens inside texts become these tokens unless ``special_as_text``. A null text is empty and has only the end id. Rows with
    a null id come first, repeated ids stay next to each other, and an empty table gives files
    without rows. Other columns are not read.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(sent.value, special_as_text)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            coded = [ids + end for ids in words.encode(batch.column(1).to_pylist())]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in coded], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "ids"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        in_order.mapInArrow(encode, TOKEN_SCHEMA)
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", INDEX_STRIDE)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )
    return spark.read.schema(TOKEN_SCHEMA).orc(path)


def describe_token_files(tokens: DataFrame) -> DataFrame:
    """Per document of token files: where its ids start in the whole corpus, how many there
    are, and their CRC-32 as little-endian 32-bit integers.

    Starts come from the totals of the files, which hold one range of document ids each, and
    from the places within each file.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            ends = ids.offsets.to_numpy()
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    measured = written(
        tokens.select("doc_id", F.col("_metadata.file_path").alias("file"), "ids").mapInArrow(
            measure, "doc_id bigint, file string, n_tokens bigint, ids_crc32 bigint"
        ),
        "token-counts",
    )
    files = measured.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy(F.col("first_id").asc_nulls_first())) - F.col("held")
    within = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        measured.withColumn("upto", within)
        .join(files.select("file", before.alias("before")), "file")
        .select("doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token files, and what the files say about each document.

    ``tokenizer_dir`` holds the vocabulary file, by default the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")
    tokens = write_token_files(read_corpus(spark, sf_dir, "documents"), fresh_folder(spark, "token-files"), vocabulary)
    return describe_token_files(tokens)
