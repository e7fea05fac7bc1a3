"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document is due a number of copies, of which the whole
ones are certain; what is left of it is the chance of one more.  Documents are ranked by random odds
divided by the odds of that chance, and the first in that order get the extra copy until the source's
target is reached.  The ranking is never sorted as a whole: sums over ever finer ranges of it show
where the target is reached, and only the documents around that place are put in order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.bytestext import pieces, word_spans
from feedworks.llm.shared import stored

#: Bits of a document's place in the ranking, and those that one pass over the sums tells apart.
PLACE_BITS, PASS_BITS = 50, 10
#: Documents of a source that are put in order around the place where its target is reached.
STRETCH = 10_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Add size, the number of words between white space in the whole text, and drop the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in pieces(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), batch.column("preference"),
                                   pa.array(np.concatenate(counts) if counts else [], pa.int64())], names=["doc_id", "source", "preference", "size"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, source string, preference double, size long")


def shared_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets more than ``most`` times its size, the others take up what is over."""
    targets = [0.0] * len(sizes)
    left, sharing = float(sum(sizes)), list(range(len(sizes)))
    while sharing:
        unit = left / sum(weights[k] for k in sharing)
        full = [k for k in sharing if unit * weights[k] > most * sizes[k]]
        for k in full or sharing:
            targets[k] = float(most * sizes[k]) if full else unit * weights[k]
        left -= sum(targets[k] for k in full)
        sharing = [k for k in sharing if k not in full] if full else []
    return targets


def copies_due(sizes: dict[float, int], target: float, most: float) -> float:
    """The factor by which a preference gives a document's copies, at most ``most``, so that all of them make up ``target`` words."""
    left, total = target, sum(p * n for p, n in sizes.items())
    for preference in sorted(sizes, reverse=True):  # those that reach the most copies, then the rest in proportion
        if not total or left / total * preference <= most:
            break
        left -= most * sizes[preference]
        total -= preference * sizes[preference]
    return left / total if total > 0 else most / min(sizes)


def _last_taken(batch: pa.Table) -> pa.Table:
    """Go down one source's documents in order; each takes an extra copy if it still fits."""
    batch = batch.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
    left, taken = batch["left"][0].as_py() if len(batch) else 0, batch["taken"].to_pylist()
    for k, size in enumerate(batch["size"].to_pylist()):
        if size <= left:
            left -= size
            taken[k] += size
    return pa.table([batch["doc_id"], batch["size"], batch["number"], pa.array(taken, pa.int64())], names=["doc_id", "size", "number", "taken"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, preference: str | None = None, seed: int = 1) -> DataFrame:
    """Choose how often each document (doc_id, text, source) enters a mix as large as the corpus.

    Sources in the order of their names, null last, weigh ``weights``, over and over.  Their targets share the words
    of all documents by weight, up to ``most`` times a source's own words.  ``preference`` names a column of positive
    numbers to which a document's copies are proportional within its source (two digits count; null and others are
    left at 1); without it all documents of a source are due equally many.

    Returns one row per document: doc_id, size (words), source_size, target (of its source) and taken, the
    words that the mix takes of it: whole copies, ``most`` of them at most.  A source's taken words stay below its
    target by less than the shortest documents that found no room.  Equal inputs and ``seed`` give equal mixes,
    however rows are dealt out; rows that repeat a doc_id count each.  A null or empty text has size 0.
    The driver holds a few numbers for each source.
    """
    chosen = F.lit(1.0) if preference is None else F.expr(
        f"coalesce(if({preference} > 0 and {preference} < 1e15, double(format_string('%.1e', double({preference}))), 1D), 1D)")
    spark = docs.sparkSession
    measured = stored(word_counts(docs.select("doc_id", F.col("source").cast("string"), chosen.alias("preference"), "text")), "document-sizes")
    groups: dict[str | None, dict[float, int]] = defaultdict(dict)
    for source, value, words in measured.groupBy("source", "preference").agg(F.sum("size")).collect():
        groups[source][value] = words
    names = sorted(groups, key=lambda s: (s is None, s or ""))
    sizes = [sum(groups[s].values()) for s in names]
    targets = shared_targets(sizes, [weights[k % len(weights)] for k in range(len(names))], most)
    factors = [copies_due(groups[s], t, most) for s, t in zip(names, targets)]
    sources = spark.createDataFrame([(k, *row) for k, row in enumerate(zip(names, sizes, targets, factors))],
                                    "number int, name string, source_size long, target double, factor double")

    due = F.expr(f"least(factor * preference, double({most}))")
    chance = F.col("due") - F.floor("due")
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / 2.0**52
    odds = random / (1 - random) * (1 - chance) / chance  # random odds over the odds of an extra copy
    ranked = measured.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("due", due).select(
        "doc_id", "size", "number", (F.floor("due") * F.col("size")).alias("taken"),
        F.when(chance > 0, F.least(F.floor(odds / (1 + odds) * 2.0**PLACE_BITS), F.lit(2**PLACE_BITS - 1))).alias("place"))
    ranked = stored(ranked, "ranked-documents")

    certain = {r["number"]: r["taken"] for r in ranked.groupBy("number").agg(F.sum("taken").alias("taken")).collect()}
    # For each source: the bits not looked at yet, the range where its target is reached, and the words to go from there.
    cuts = {k: (PLACE_BITS, 0, t - certain.get(k, 0)) for k, t in enumerate(targets)}
    waiting = {r["number"] for r in ranked.where("place is not null").groupBy("number").count().where(F.col("count") > STRETCH).collect()}

    def placed() -> DataFrame:
        table = spark.createDataFrame([(k, *cut) for k, cut in cuts.items()], "number int, bits int, range long, left double")
        return ranked.join(F.broadcast(table), "number")

    while waiting:
        within = placed().where(F.col("number").isin(waiting)).where("shiftright(place, bits) = range")
        sums = within.groupBy("number", F.expr(f"shiftright(place, bits - {PASS_BITS})").alias("part")).agg(F.sum("size"), F.count("*"))
        parts = defaultdict(list)
        for number, part, words, count in sums.collect():
            parts[number].append((part, words, count))
        for number, found in parts.items():
            bits, _, left = cuts[number]
            for part, words, count in sorted(found):
                if words > left:
                    break
                left -= words
            else:
                part, count = part + 1, 0  # all of them fit
            cuts[number] = bits - PASS_BITS, part, left
            if count <= STRETCH or bits == PASS_BITS:
                waiting.discard(number)
    at = F.expr("shiftright(place, bits)")
    split = placed()
    sure = split.where(F.col("place").isNull() | (at != F.col("range"))).select(
        "doc_id", "size", "number", (F.col("taken") + F.when(at < F.col("range"), F.col("size")).otherwise(0)).alias("taken"))
    last = split.where(at == F.col("range")).select("doc_id", "size", "number", "taken", "place", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    last = last.groupBy("number").applyInArrow(_last_taken, f"doc_id {kind}, size long, number int, taken long")
    return sure.union(last).join(F.broadcast(sources), "number").select("doc_id", "size", "source_size", "target", "taken")
