"""Operators that add columns to documents: the caller's columns keep their names and values, whatever they are."""

from __future__ import annotations

from tessera.llm import decontaminate, mixing, ngram_join, toxicity
from tessera.llm.frames import SCHEMAS

# Names of columns that the operators use while they work.
NAMES = ["copies", "steps", "draws", "rate_source", "row", "_text", "tox_raw", "tox_margin", "tox_score", "tox_row"]


def clashing(spark):
    rows = [(i, f"made up text number {i} about a stupid idiot" if i % 2 else f"a fine day {i}", "en", "web", None) for i in range(40)]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in NAMES])


def own_values(df):
    return sorted({(r["doc_id"], *[r[n] for n in NAMES]) for r in df.collect()})


def test_columns_of_any_name_are_kept(spark):
    docs = clashing(spark)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], SCHEMAS["labels"])
    benchmark = spark.createDataFrame([(1, "nothing of this is there")], SCHEMAS["benchmark"])
    model = toxicity.learn_toxicity(docs, labels)
    assert model.trees is not None
    for found in (
        toxicity.score_toxicity(docs, model),
        mixing.mix_sources(docs, total_bytes=10**5),
        decontaminate.find_contamination(docs, benchmark),
        decontaminate.find_contamination(docs, benchmark, block_bytes=1),
    ):
        assert own_values(found) == own_values(docs)


def test_empty_tables(spark):
    docs, labels, benchmark = clashing(spark).limit(0), spark.createDataFrame([], SCHEMAS["labels"]), spark.createDataFrame([], SCHEMAS["benchmark"])
    assert toxicity.remove_toxic(docs, labels).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert decontaminate.remove_contaminated(docs, benchmark).count() == 0
    assert ngram_join.keep_one_of_each(docs).count() == 0


def test_texts_of_one_template_form_no_group(spark):
    """60 made-up texts of 104 words that share 80 of their 100 shingles, which is too few for a link."""
    shared = " ".join(f"w{i}" for i in range(84))
    rows = [(i, f"{shared} " + " ".join(f"own{i}x{k}" for k in range(20)), None, None, None) for i in range(60)]
    # Each own shingle is in one more text, so that it counts as shared.
    rows += [(100 + i, " ".join(f"own{i}x{k}" for k in range(20)), None, None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).selectExpr("doc_id AS row_id", "text")
    rare = ngram_join.rare_shingles(ngram_join.index_blocks(docs, 5, 3), 75, 3)
    sizes = [r["count"] for r in ngram_join.candidate_groups(rare).groupBy("root").count().collect()]
    assert max(sizes, default=0) <= 2
