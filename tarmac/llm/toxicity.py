"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

Labelled texts teach a lexicon of words and word beginnings that mark toxic
ones. The features of a text are how densely it uses them, how often near a
second-person word, and its rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import storage

SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton vous votre usted ti tus".split())
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$*!]+[^\W\d_]")  # as in "id1ot"
_NEAR = 5
FEATURES = ["strong", "weak", "strong_hits", "near_you", "capitals", "exclaims", "punctuation", "disguised"]


def _terms(word: str) -> list[str]:
    """The word, and its beginnings of 4 to 7 letters, marked by a star."""
    return [word, *(f"{word[:n]}*" for n in range(4, min(len(word), 7) + 1))]


def learn_lexicon(texts: DataFrame, size: int = 2000) -> dict[str, bool]:
    """The ``size`` terms that mark toxic texts most clearly, from ``texts`` (text, toxic); true where strong.

    A term counts once a text. It must be in so many more toxic texts than
    chance gives that none of all terms would be by accident. Strong terms have
    at most a twentieth of their texts among the clean ones.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.text, batch.toxic):
                words = set(_WORD.findall((text or "").lower()))
                counts[int(toxic)].update({t for w in words for t in _terms(w)})
            terms = list(counts[1])  # one with no toxic text here still counts where it has some
            terms += [t for t in counts[0] if t not in counts[1]]
            yield pd.DataFrame(
                {"term": terms, "bad": [counts[1][t] for t in terms], "good": [counts[0][t] for t in terms]}
            )

    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    n_bad, n = int(totals[0] or 0), int(totals[1])
    if n_bad in (0, n):
        return {}
    share = n_bad / n
    terms = storage.written(
        texts.mapInPandas(counted, "term string, bad long, good long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")),
        "toxic-terms",
    )
    rate = F.expr("bad / (bad + good)")
    surplus = F.col("bad") * F.log(rate / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log((1 - rate) / (1 - share))
    ).otherwise(0)
    found = (
        terms.where("bad > 0").where(rate > share).withColumn("surplus", surplus)
        .where(F.col("surplus") > log(max(1, terms.count())) + 1)
        .orderBy(F.desc("surplus"), "term").limit(size)
    )
    return {r.term: r.good <= 0.05 * (r.bad + r.good) for r in found.collect()}


class _Lexicon(dict):
    """Looks up words: 2 for a strong one, 1 for a weak one, else 0. Keeps what it has found, up to a bound."""

    def __init__(self, terms: dict[str, bool]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        found = max((1 + self.terms[t] for t in _terms(word) if t in self.terms), default=0)
        if len(self) < 500_000:
            self[word] = found
        return found


def text_features(text: str | None, lexicon: _Lexicon) -> list[float]:
    """The :data:`FEATURES` of a whole text; all 0 without words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    hits = np.fromiter(map(lexicon.__getitem__, words), np.int8, len(words))
    strong = np.flatnonzero(hits == 2)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in strong)
    n, size = len(words), len(text)
    return [
        len(strong) / n,
        np.count_nonzero(hits == 1) / n,
        float(min(len(strong), 5)),
        near / n,
        len(re.findall("[A-ZÀ-ÖØ-Þ]", text)) / size,
        (text.count("!") + text.count("?")) / size,
        sum(map(text.count, ".,;:#$%&*|")) / size,
        len(_DISGUISED.findall(text)) / n,
    ]


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Score every whole text of ``docs`` from 0 to 1, learning from ``labels`` (doc_id, toxic 0 or 1).

    Trains on at most ``most_labelled`` labelled documents, picked by a hash of
    their ids, and on none that is held out; a quarter of them calibrates the
    scores. A null text has no words. Without labels of both kinds all scores
    are 0. Rows that repeat a doc_id are scored by their own texts; other columns
    are ignored. Returns doc_id, held_out, score and predicted.
    """
    usable = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = storage.written(usable.orderBy(F.xxhash64("doc_id")).limit(most_labelled), "toxicity-labels")
    docs = docs.select("doc_id", "text")
    # at most most_labelled rows of two numbers
    train = storage.written(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-training")
    terms = learn_lexicon(train)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = _Lexicon(terms)
        for batch in batches:
            rows = pd.DataFrame([text_features(t, lexicon) for t in batch.text], columns=FEATURES, dtype=float)
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), rows], axis=1)

    columns = ", ".join(f"{f} double" for f in FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = storage.written(train.mapInPandas(measured, f"doc_id long, toxic int, {columns}"), "toxicity-features")
    known = vectors.transform(known).withColumn("calibrates", F.expr("pmod(xxhash64(doc_id, 1), 4) = 0"))
    kinds = known.groupBy("calibrates", "toxic").count().count()
    result = docs.mapInPandas(measured, f"doc_id long, {columns}").withColumn("held_out", held_out())
    if kinds < 4:
        return result.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=1).fit(known.where("not calibrates"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(
        raw(known.where("calibrates")).select("raw", F.col("toxic").cast("double").alias("toxic"))
    )
    scored = calibration.transform(raw(vectors.transform(result)).select("doc_id", "held_out", "raw"))
    return scored.select("doc_id", "held_out", "score", F.expr("int(score >= 0.5)").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's calibrated toxicity."""
    return score_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
