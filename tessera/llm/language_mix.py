"""Language identification by multilingual mixture inference.

Each language has a distribution of letter trigrams, counted over all labelled documents that may
be learned from. A document is taken as a mixture of languages: expectation-maximisation
finds the shares that make its trigrams most likely. Of the nested sets of its likeliest
languages, the one with the best likelihood less a penalty for each language is chosen, so
that a few borrowed words do not count as a language.

Trigrams are hashed to a fixed number of bins, so the counts that reach the Spark driver are
bounded by the number of languages, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import is_held_out
from tessera.llm.frames import read_corpus

UNKNOWN = "und"
BIN_BITS = 15
BINS = 1 << BIN_BITS
SMOOTHING = 0.5
ROUNDS = 15
# Each language costs this many times the logarithm of the number of trigrams. Neighbouring trigrams
# depend on each other, so the cost is far above the usual half.
PENALTY = 5.0
# Languages with a smaller share are not candidates for the set.
LEAST_SHARE = 0.02

_LETTERS_ONLY = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts per bin of the letter trigrams of a whole text, words padded by spaces."""
    letters = f" {text} ".lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY)
    b = np.frombuffer(letters, dtype=np.uint8).astype(np.uint32)
    middle = b[1:-1] != 32
    code = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:])[middle]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BIN_BITS), minlength=BINS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, one row per language in ``languages``."""

    languages: list[str]
    probabilities: np.ndarray


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of each value of ``lang`` over all rows of ``docs``.

    Rows with a null text or language teach nothing; without any there are no languages.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held[lang] = held.get(lang, 0) + trigram_counts(text)
        for lang, counts in held.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bin": bins, "held": counts[bins]})

    rows = docs.select("lang", "text").dropna()
    sums = rows.mapInPandas(count, "lang string, bin int, held long").groupBy("lang", "bin").agg(F.sum("held").alias("held"))
    found = sums.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((len(languages), BINS), SMOOTHING)
    counts[[languages.index(x) for x in found["lang"]], found["bin"].to_numpy(dtype=int)] += found["held"].to_numpy(dtype=float)
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def fit_shares(p: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages in ``p`` (languages x trigrams) by expectation-maximisation,
    and the log-likelihood of the counts under them."""
    shares = np.full(len(p), 1 / len(p))
    if len(p) > 1:
        total = counts.sum()
        for _ in range(ROUNDS):
            shares = shares * (p @ (counts / (shares @ p))) / total
    return shares, float(counts @ np.log(shares @ p))


def infer_mixture(text: str | None, model: LanguageModel) -> dict[str, float]:
    """Languages of a text with their shares, largest first; empty without letters."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    counts = trigram_counts(text)
    bins = np.flatnonzero(counts)
    if not len(bins):
        return {}
    held, p = counts[bins].astype(float), model.probabilities[:, bins]
    shares, _ = fit_shares(p, held)
    order = np.argsort(-shares, kind="stable")
    best: tuple[float, np.ndarray, np.ndarray] | None = None
    for n in range(1, max(1, int((shares >= LEAST_SHARE).sum())) + 1):
        chosen = order[:n]
        own, likelihood = fit_shares(p[chosen], held)
        value = likelihood - PENALTY * n * np.log(held.sum() + 1)
        if best is None or value > best[0]:
            best = value, chosen, own
    ranked = sorted(zip(best[2], best[1]), key=lambda x: (-x[0], x[1]))
    return {model.languages[i]: float(min(1.0, share)) for share, i in ranked}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_mix`` (map of languages to shares), ``lang_pred`` and ``score``.

    The prediction is the language of the largest share, which is its score; a text without
    letters, or null, is ``und`` with score 0. Only ``text`` is read for it. Columns of the added
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("langs array<string>, shares array<double>")
    def mixtures(texts: pd.Series) -> pd.DataFrame:
        found = [infer_mixture(text, sent.value) for text in texts]
        return pd.DataFrame({"langs": [list(m) for m in found], "shares": [list(m.values()) for m in found]})

    return (
        docs.withColumn("lang_mix", mixtures("text"))
        .withColumn("lang_pred", F.coalesce(F.get("lang_mix.langs", F.lit(0)), F.lit(UNKNOWN)))
        .withColumn("score", F.coalesce(F.get("lang_mix.shares", F.lit(0)), F.lit(0.0)))
        .withColumn("lang_mix", F.map_from_arrays("lang_mix.langs", "lang_mix.shares"))
    )


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_corpus(spark, sf_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_mix")
