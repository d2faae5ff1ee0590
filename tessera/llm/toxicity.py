"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities over the whole text: words of a learned lexicon, plain and after
undoing look-alike characters, how near they stand to words that address the reader,
capitals, punctuation, and words with characters swapped in. The lexicon holds words and word stems,
learned from how many toxic and other documents use them. The trees' output is then
calibrated by isotonic regression on documents the trees have not seen.

Learning uses a bounded sample of the labelled documents; every document is scored, in one
pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import fold, in_sample, is_held_out
from tessera.llm.frames import read_corpus, written

THRESHOLD = 0.3
# Labelled documents to learn from, at most about this many.
SAMPLE_ROWS = 20_000
LEXICON_TERMS = 400
# Besides whole words, their first letters up to these lengths count, to catch inflected forms.
STEM_LETTERS = (4, 5, 7)
# A lexicon term is used by toxic documents at least this many times as often, and by this many or
# this share of them.
LEAST_RATIO = 8.0
LEAST_TOXIC_DOCS = 3
LEAST_TOXIC_SHARE = 0.01
# Words on either side of a lexicon word in which an address to the reader counts as near.
NEAR = 4
TREES = 20
TREE_DEPTH = 3
CALIBRATION_FOLD = 3

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes tus".split()
)
# Characters written in place of letters.
LOOK_ALIKES = str.maketrans("013457@$!|", "oieastasil")

_TOKEN = re.compile(r"[^\W_]+(?:[@$!|*0-9]+[^\W_]+)*")
_PUNCTUATION = re.compile(r"[^\w\s]")
_SHOUT = re.compile(r"[!?]")


@dataclass(frozen=True)
class Lexicon:
    """Whole words and stems with their weights: the logarithm of how much commoner they are
    in toxic documents."""

    words: dict[str, float]
    stems: dict[str, float]

    def weight(self, word: str) -> float:
        """Weight of a lower-case word, 0 if neither it nor a stem of it is listed."""
        stem = self.stems.get
        return self.words.get(word) or stem(word[:7]) or stem(word[:5]) or stem(word[:4]) or 0.0


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Features of a whole text; all 0 for a null or empty one."""
    text = text or ""
    words = _TOKEN.findall(text.lower())
    n = len(words) or 1
    plain = hidden = swapped = near = 0
    total = 0.0
    for i, word in enumerate(words):
        if weight := lexicon.weight(word):
            plain += 1
            total += weight
        elif word.isalpha():
            continue
        else:
            swapped += 1
            if not lexicon.weight(word.translate(LOOK_ALIKES)):
                continue
            hidden += 1
        near += not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1])
    found = plain + hidden
    chars = len(text) or 1
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [
        plain / n,
        hidden / n,
        math.log1p(found),
        total / n,
        near / (found or 1),
        capitals / chars,
        len(_PUNCTUATION.findall(text)) / chars,
        len(_SHOUT.findall(text)) / chars,
        swapped / n,
        math.log1p(len(words)),
    ]


def stems_of(words: Column, letters: int) -> Column:
    """The first letters of each word that has so many, marked by ``*``."""
    long_enough = F.filter(words, lambda w: F.length(w) >= letters)
    return F.transform(long_enough, lambda w: F.concat(F.left(w, F.lit(letters)), F.lit("*")))


def learn_lexicon(labelled: DataFrame, most_terms: int = LEXICON_TERMS) -> Lexicon:
    """Words and stems far commoner in toxic documents.

    ``labelled`` has the columns ``text`` and ``toxic``.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = F.array_distinct(F.concat(words, *[stems_of(words, letters) for letters in STEM_LETTERS]))
    terms = labelled.select("toxic", F.explode(terms).alias("term"))
    used = terms.where("term != ''").groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    bad, good = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    bad, good = bad or 0, good or 0
    ratio = (F.col("bad") / (bad + 1.0)) / ((F.col("good") + 0.5) / (good + 1.0))
    top = (
        used.where(F.col("bad") >= max(LEAST_TOXIC_DOCS, LEAST_TOXIC_SHARE * bad))
        .select("term", "bad", F.log(ratio).alias("weight"))
        .where(F.col("weight") >= math.log(LEAST_RATIO))
        .orderBy((F.col("weight") * F.col("bad")).desc(), "term")
        .limit(most_terms)
    )
    found = {r.term: r.weight for r in top.collect()}
    return Lexicon(
        {term: weight for term, weight in found.items() if term[-1] != "*"},
        {term[:-1]: weight for term, weight in found.items() if term[-1] == "*"},
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over the features and their calibration; without trees, every text
    has the score ``rate``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def sample_labels(labels: DataFrame, rows: int) -> DataFrame:
    """One row ``(doc_id, toxic)`` per labelled document, about ``rows`` at most, chosen by a hash."""
    one_each = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, one_each.count()))
    return one_each.where(in_sample(share, F.lit(5), "doc_id"))


def features_column(spark: SparkSession, lexicon: Lexicon) -> Callable[[str], Column]:
    """A function from a text column to the column of its features."""
    sent = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text, sent.value) for text in texts])

    return lambda text: array_to_vector(features(text))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, lexicon_terms: int = LEXICON_TERMS
) -> ToxicityModel:
    """Learn from the labelled rows of ``docs``, about ``sample_rows`` at most, with a lexicon of up to ``lexicon_terms``.

    Documents of the calibration fold calibrate the scores, the others grow the trees; if either part
    lacks toxic or other documents, all serve both. Without two kinds of labels there is no
    model, and the share of toxic labels (0 without any) is every text's score.
    """
    chosen = F.broadcast(sample_labels(labels, sample_rows))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    lexicon = learn_lexicon(labelled, lexicon_terms)
    features = features_column(docs.sparkSession, lexicon)
    rows = written(
        labelled.select(
            F.col("toxic").cast("double").alias("label"),
            (fold(F.col("doc_id")) == CALIBRATION_FOLD).alias("calibrates"),
            vector_to_array(features("text")).alias("features"),
        ),
        "toxicity-features",
    ).withColumn("features", array_to_vector("features"))
    kinds = {(r.calibrates, r.label): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    positive = sum(n for (_, label), n in kinds.items() if label)
    rate = positive / (sum(kinds.values()) or 1)
    if rate in (0.0, 1.0):
        return ToxicityModel(lexicon, None, None, rate)
    apart = len(kinds) == 4
    grower = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=7)
    trees = grower.fit(rows.where("not calibrates") if apart else rows)
    scored = trees.transform(rows.where("calibrates") if apart else rows)
    pairs = scored.select(vector_to_array("probability")[1].alias("raw"), "label")
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw").fit(pairs), rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity``, 0 to 1; a column of that name is replaced.

    Only ``text`` is read for it. Null and empty texts are scored like texts without any finding.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.rate))
    features = features_column(docs.sparkSession, model.lexicon)
    names = {"features": "tox_features", "raw": "tox_raw", "found": "tox_probability"}
    trees = model.trees.copy().setFeaturesCol(names["features"]).setProbabilityCol(names["found"])
    trees = trees.setRawPredictionCol("tox_margin").setPredictionCol("tox_class")
    calibration = model.calibration.copy().setFeaturesCol(names["raw"]).setPredictionCol("tox_score")
    # The caller's columns travel as one, so that none has the name of a column added here.
    packed = docs.select(F.struct("*").alias("tox_row"), features("text").alias(names["features"]))
    found = trees.transform(packed)
    found = calibration.transform(found.withColumn(names["raw"], vector_to_array(names["found"])[1]))
    kept = [F.col("tox_row")[c].alias(c) for c in docs.columns if c != "toxicity"]
    return found.select(*kept, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "tox_score")).alias("toxicity"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity stays below ``threshold``, with their columns."""
    model = learn_toxicity(docs.where(~is_held_out(F.col("doc_id"))), labels)
    return score_toxicity(docs, model).where(F.col("toxicity") < threshold).select(*docs.columns)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that are not held out."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    model = learn_toxicity(docs.where(~held_out), read_corpus(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
