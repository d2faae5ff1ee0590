"""Word statistics over book text: line count, word frequencies and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ascii_tokens, non_empty, unicode_tokens
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.sources.tables import read_table
from tessera.sources.workspace import fresh_folder


def book_text(spark: SparkSession, folder: str) -> DataFrame:
    """The book text as a one-column text source (``value``), one row per line."""
    return read_table(spark, folder, "book_lines").select("value")


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """``n_lines``: every line counts, blank and repeated ones included."""
    return book_text(spark, folder).agg(F.count("*").alias("n_lines"))


def _word_counts(lines: DataFrame, tokens) -> DataFrame:
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_count_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over case-folded Unicode words, empty token kept; by n, then word."""
    return _word_counts(book_text(spark, folder), unicode_tokens).orderBy("n", "word")


def word_count_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over case-kept ASCII words, empty token kept; by n, then word."""
    return _word_counts(book_text(spark, folder), ascii_tokens).orderBy("n", "word")


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(rank, word, n)``: the k most frequent case-folded words, empty token excluded."""
    counts = _word_counts(book_text(spark, folder), lambda v: non_empty(unicode_tokens(v)))
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def top_words_per_book(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """``(book_id, rank, word, n)``: each book's k most frequent case-folded words."""
    lines = read_table(spark, folder, "book_lines")
    words = lines.select("book_id", F.explode(non_empty(unicode_tokens(F.col("value")))).alias("word"))
    counts = words.groupBy("book_id", "word").agg(F.count("*").alias("n"))
    ranked = top_k_per_group(counts, ["book_id"], k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("book_id", "rank", "word", "n")


def distinctive_words(lines: DataFrame) -> DataFrame:
    """``(book_id, word, n, n_books, weight)`` for each book and word of ``lines``, which has ``book_id`` and ``value``.

    ``n`` counts the word in the book and ``n_books`` the books that use it. ``weight`` is ``n`` times the
    logarithm of all books, wordless ones included, over ``n_books``: 0 for a word of every book.
    """
    words = lines.select("book_id", F.explode(non_empty(unicode_tokens(F.col("value")))).alias("word"))
    counts = words.groupBy("book_id", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("n_books"))
    books = lines.select("book_id").distinct().agg(F.count("*").alias("books"))
    weight = F.col("n") * F.log(F.col("books") / F.col("n_books"))
    joined = counts.join(spread, "word").crossJoin(F.broadcast(books))
    return joined.select("book_id", "word", "n", "n_books", weight.alias("weight"))


def distinctive_words_per_book(spark: SparkSession, path: str) -> DataFrame:
    """Word weights of text files that lie in one folder ``book_id=<id>`` per book below ``path``."""
    return distinctive_words(spark.read.schema("value string, book_id bigint").text(path))


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write ``(word, book_id, line_ids)`` of ``lines`` to ``path``: the lines of each book that hold each word.

    Rows are sorted by word, within and across files, so looking up a word reads only the row groups whose
    range holds it.
    """
    words = lines.select("line_id", "book_id", F.explode(F.array_distinct(non_empty(unicode_tokens(F.col("value"))))).alias("word"))
    index = words.groupBy("word", "book_id").agg(F.sort_array(F.collect_list("line_id")).alias("line_ids"))
    index.repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id").write.parquet(path)


def word_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The search index of all books, written to the new folder ``path``."""
    path = path or fresh_folder(spark, "word-index")
    write_word_index(read_table(spark, folder, "book_lines"), path)
    return spark.read.schema("word string, book_id bigint, line_ids array<bigint>").parquet(path)


# DuckDB statements stating the same results over the tables registered as views.
_DUCK_UNICODE_TOKENS = (
    "string_split_regex(lower(replace(replace(value, 'Σ', 'σ'), 'İ', 'i')), '[^\\p{L}\\p{N}_]+')"
)
LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM book_lines"
WORD_COUNT_UNICODE_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_DUCK_UNICODE_TOKENS}) AS word FROM book_lines)
GROUP BY word ORDER BY n, word
"""
WORD_COUNT_ASCII_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split_regex(value, '[^A-Za-z0-9_]+')) AS word FROM book_lines)
GROUP BY word ORDER BY n, word
"""
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest({_DUCK_UNICODE_TOKENS}) AS word FROM book_lines)
      WHERE word <> '' GROUP BY word)
QUALIFY rank <= 10
"""
TOP_WORDS_PER_BOOK_SQL = f"""
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT book_id, word, count(*) AS n
      FROM (SELECT book_id, unnest({_DUCK_UNICODE_TOKENS}) AS word FROM book_lines)
      WHERE word <> '' GROUP BY book_id, word)
QUALIFY rank <= 5
"""
DISTINCTIVE_WORDS_PER_BOOK_SQL = f"""
WITH counts AS (
  SELECT book_id, word, count(*) AS n FROM (SELECT book_id, unnest({_DUCK_UNICODE_TOKENS}) AS word FROM book_lines)
  WHERE word <> '' GROUP BY book_id, word)
SELECT book_id, word, n, n_books, n * ln((SELECT count(DISTINCT book_id) FROM book_lines) / n_books) AS weight
FROM counts JOIN (SELECT word, count(*) AS n_books FROM counts GROUP BY word) USING (word)
"""
WORD_INDEX_SQL = f"""
SELECT word, book_id, list(DISTINCT line_id ORDER BY line_id) AS line_ids
FROM (SELECT line_id, book_id, unnest({_DUCK_UNICODE_TOKENS}) AS word FROM book_lines)
WHERE word <> '' GROUP BY word, book_id
"""
