"""Text quality from a sparse ensemble of rules over text statistics.

Every path through a small forest of shallow trees is a candidate rule ("few symbols and many
different words").  A logistic regression with an L1 penalty weighs the rules and drops most of
them, and what is left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.bytestext import SPACES, pieces, word_hashes, word_spans
from feedworks.llm.shared import map_texts, stored

#: What is measured of a text.  Shares are of its bytes other than white space, or of its words.
STATISTICS = ["words", "word_bytes", "capitals", "digits", "symbols", "closed_words", "repeated_next", "different_words", "top_word"]


def _classes() -> dict[str, np.ndarray]:
    found = {name: np.zeros(256, dtype=bool) for name in ("capitals", "digits", "symbols")}
    found["capitals"][65:91] = found["digits"][48:58] = found["symbols"][33:127] = True
    for part in (slice(48, 58), slice(65, 91), slice(97, 123)):
        found["symbols"][part] = False
    return found


_CLASSES = _classes()


def _measure(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; zeros for an empty one."""
    rows = []
    for _, data, offsets in pieces(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        totals = lambda mask, at: np.diff(np.concatenate([[0], np.cumsum(mask)])[at])
        n, solid = np.diff(first), np.maximum(totals(~SPACES[data], offsets), 1)
        each = np.maximum(n, 1)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = words[1:] == words[:-1]
        again[first[:-1][n > 0]] = False
        closed = _CLASSES["symbols"][data[ends - 1]] if len(ends) else np.zeros(0, dtype=bool)
        kinds = [np.unique(words[a:b], return_counts=True)[1] for a, b in zip(first[:-1], first[1:])]
        rows.append(np.column_stack([
            n, solid * (n > 0) / each, *[totals(_CLASSES[c][data], offsets) / solid for c in ("capitals", "digits", "symbols")],
            totals(closed, first) / each, totals(again, first) / each,
            [len(k) for k in kinds] / each, [k.max(initial=0) for k in kinds] / each]))
    return np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the STATISTICS of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, pa.float64()) for c in _measure(batch.column("text")).T]],
                                  names=["doc_id", *STATISTICS])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), run, ", ".join([f"doc_id {kind}", *[f"{s} double" for s in STATISTICS]]))


@dataclass
class RuleModel:
    """Weighted rules, each a conjunction of SQL conditions, and the bias."""

    rules: list[tuple[str, float]]
    bias: float

    def score(self) -> Column:
        """The probability of label 1 as an expression over STATISTICS columns."""
        total = " + ".join([f"{self.bias!r}D", *[f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.rules]])
        return F.expr(f"1D / (1D + exp(-({total})))")


def _paths(forest: str) -> list[str]:
    """All conditions on the way to any node below a root, from a forest's printed trees."""
    found, way = {}, []
    for line in forest.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            way = [(depth, rule) for depth, rule in way if depth < len(m[1])]
            way.append((len(m[1]), f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}D"))
            found[" and ".join(rule for _, rule in way)] = True
        elif "Tree" in line:
            way = []
    return list(found)


def fit_quality(labelled: DataFrame, sample: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on at most ``sample`` rows of STATISTICS and label (0 or 1), chosen by a hash of the row.

    Labels of one kind only, or none, give a constant score.
    """
    rows = labelled.where("label is not null").select(*STATISTICS, F.col("label").cast("double"))
    rows = stored(rows.orderBy(F.xxhash64(*STATISTICS)).limit(sample), "quality-sample")
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        return RuleModel([], float(np.log((ones + 1) / (n - ones + 1))))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7).fit(vectors)
    rules = _paths(forest.toDebugString)
    if not rules:
        return RuleModel([], float(np.log(ones / (n - ones))))
    held = rows.select("label", F.array(*[F.expr(f"cast({rule} as double)") for rule in rules]).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        held.select("label", array_to_vector("held").alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleModel([(rule, float(w)) for rule, w in zip(rules, weights) if w], float(lasso.intercept))
