"""Language of whole texts: the language family first, then its close relatives two by two.

A text becomes the frequencies of its letter trigrams (over UTF-8 bytes, hashed into BUCKETS).
A logistic regression picks the family; within it a linear support vector machine for every pair
of languages votes.  Models are fitted by Spark on a bounded sample of labelled texts, and
applied to a batch of texts as one matrix product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.bytestext import pieces
from feedworks.llm.shared import map_texts, stored

BUCKETS = 4096
UNKNOWN = "und"
#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "pl", "ru", "sk", "uk"],
    "semitic": ["ar", "he"],
}


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint32)
    codes[:128] = 32
    codes[97:123] = np.arange(97, 123)
    codes[65:91] = codes[97:123]
    return codes


_LETTERS = _letters()


def trigram_rows(texts: pa.Array, rows: int = 1024) -> Iterator[np.ndarray]:
    """Unit-length trigram frequencies of the texts, at most ``rows`` texts at a time."""
    for _, data, offsets in pieces(texts):
        codes = _LETTERS[data]
        grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        for at in range(0, len(offsets) - 1, rows):
            spans = list(itertools.pairwise(offsets[at:at + rows + 1]))
            found = np.zeros((len(spans), BUCKETS), dtype=np.float32)
            for row, (a, b) in zip(found, spans):
                if b - a >= 3:
                    row += np.bincount(grams[a:b - 2], minlength=BUCKETS)
            yield found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Families with their languages, and the weights (a column each) of the linear models."""

    families: list[list[str]]
    family_weights: np.ndarray
    family_bias: np.ndarray
    pairs: dict[tuple[str, str], int]
    pair_weights: np.ndarray
    pair_bias: np.ndarray

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        odds = rows @ self.family_weights + self.family_bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        margins = rows @ self.pair_weights + self.pair_bias
        languages, scores = np.empty(len(rows), dtype=object), odds.max(axis=1)
        for k, family in enumerate(self.families):
            own = np.flatnonzero(odds.argmax(axis=1) == k)
            wins = np.zeros((len(own), len(family), 2))  # wins, then the least margin of a win
            wins[:, :, 1] = np.inf
            for (i, a), (j, b) in itertools.combinations(enumerate(family), 2):
                margin = margins[own, self.pairs[a, b]]
                for side, sign in ((i, 1), (j, -1)):
                    wins[:, side, 0] += sign * margin > 0
                    wins[:, side, 1] = np.minimum(wins[:, side, 1], sign * margin)
            best = np.lexsort((wins[:, :, 1], wins[:, :, 0]), axis=1)[:, -1] if len(own) else own
            languages[own] = np.array(family, dtype=object)[best]
            scores[own] *= 1 / (1 + np.exp(-4 * np.clip(wins[np.arange(len(own)), best, 1], -20, 20)))
        return list(languages), scores


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` different texts of each language, chosen by a hash of the text."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    different = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    shares = different.select("lang", (2.0 * per_language / F.col("n")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "text")


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled texts (text, lang) of each language; None without any."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in trigram_rows(batch.column("text")) for row in part]
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.list_(pa.float32()))], names=["lang", "rows"])

    rows = stored(map_texts(_sample(labelled, per_language), featured, "lang string, rows array<float>"), "language-sample")
    known = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not known:
        return None
    of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = [list(g) for _, g in itertools.groupby(sorted(known, key=lambda x: (of.get(x, x), x)), key=lambda x: of.get(x, x))]
    dense = rows.select("lang", array_to_vector("rows").alias("dense")).coalesce(4)
    vectors = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense).drop("dense").cache()  # keeps short texts sparse
    weights, bias = np.zeros((BUCKETS, len(families))), np.zeros(len(families))
    if len(families) > 1:
        label = F.coalesce(*[F.when(F.col("lang").isin(f), F.lit(float(k))) for k, f in enumerate(families)])
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(vectors.withColumn("label", label))
        weights, bias = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()
    pairs = [pair for family in families for pair in itertools.combinations(family, 2)]
    machines = [LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(
        vectors.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))) for a, b in pairs]
    vectors.unpersist()
    return LanguageModel(families, weights, bias, {pair: k for k, pair in enumerate(pairs)},
                         np.array([m.coefficients.toArray() for m in machines]).reshape(-1, BUCKETS).T,
                         np.array([m.intercept for m in machines]))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents (doc_id, text); the text itself is dropped.

    A null text, one without letters, or any text when there is no model, is ``UNKNOWN`` with
    score 0.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.predict(rows) for rows in trigram_rows(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("letters"),
                                   pa.array([x for names, _ in parts for x in names], pa.string()),
                                   pa.array(np.concatenate([s for _, s in parts]) if parts else [], pa.float64())],
                                  names=["doc_id", "letters", "lang_pred", "score"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = map_texts(rows, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, letters boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
