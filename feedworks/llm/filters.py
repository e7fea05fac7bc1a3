"""Which filter removes which documents, for every order in which the filters could run.

A document's failures are one number with a bit for each filter.  Counts per such mask add up, so the
outcome of all orders follows from at most 32 counts a part, without another look at the documents.

One filter drops texts that an earlier document already has.  A counting Bloom sketch of all texts goes
first: every task counts its texts by cell, and the counts are summed.  A text that has a cell to itself
is unique for certain.  Only the others are grouped by their full text, which gives each text's least id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.bytestext import CASED_CODES, pieces, word_hashes, word_spans
from feedworks.llm.shared import sized, stored

#: Letters of the filters, whose bits follow in this order.
FILTERS = "ABCDE"
#: Cells of a block of the sketch, and blocks at most: 64 MB, in which 33 million texts have 16 cells each.
#: More texts share cells, so more unique ones are looked at in full; the outcome is the same.
BLOCK_CELLS, MOST_BLOCKS = 4096, 1 << 17
CELLS_EACH = 16

_MARKS = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])


def _failures(texts: pa.Array) -> np.ndarray:
    """Bits for too few words (A), too few different ones (B), many capitals (C) and marks (D)."""
    found = [np.zeros(0, dtype=np.int32)]
    for _, data, offsets in pieces(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends, CASED_CODES)
        totals = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        n = np.diff(first)
        different = np.array([len(np.unique(words[a:b])) for a, b in itertools.pairwise(first)])
        capitals, points = totals((data >= 65) & (data <= 90)), totals((data & 0xC0) != 0x80)
        fails = [n < 200, 100 * different < 50 * n, 100 * capitals > 2 * points, totals(_MARKS[data]) > 0]
        found.append(sum(f.astype(np.int32) << k for k, f in enumerate(fails)))
    return np.concatenate(found)


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, text_hash and mask, the failures that a text shows by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "part", "text_hash")), pa.array(_failures(batch.column("text")), pa.int32())],
                                  names=["doc_id", "part", "text_hash", "mask"])
    return docs.mapInArrow(run, "doc_id long, part string, text_hash long, mask int")


def _cells(blocks: int) -> tuple[Column, list[Column]]:
    """The block of a text_hash and its two cells there."""
    h = F.col("text_hash")
    return F.pmod(h, F.lit(blocks)).alias("block"), [F.shiftrightunsigned(h, bits).bitwiseAND(BLOCK_CELLS - 1).cast("int") for bits in (40, 52)]


def shared_cells(hashes: DataFrame, blocks: int) -> DataFrame:
    """The merged sketch of all text_hash values: for each block, bits of the cells counted more than once."""
    block, cells = _cells(blocks)
    counts = hashes.select(block, F.explode(F.array_distinct(F.array(*cells))).alias("cell")).groupBy("block", "cell").count()
    words = counts.where("count > 1").groupBy("block", F.expr("cell div 64").cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cell % 64))").alias("bits"))
    return words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("m")).select(
        "block", F.expr(f"transform(sequence(0, {BLOCK_CELLS // 64 - 1}), w -> coalesce(m[w], 0L))").alias("bits"))


def _may_repeat(rows: DataFrame, sketch: DataFrame, blocks: int) -> DataFrame:
    """The rows whose text_hash finds both its cells shared."""
    block, cells = _cells(blocks)
    found = rows.withColumn("block", block).join(F.broadcast(sketch), "block")
    for cell in cells:
        word = F.get("bits", F.floor(cell / 64).cast("int"))
        found = found.where(F.getbit(word, cell % 64) == 1)
    return found.select(rows.columns)


def flag_repeats(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add ``repeats`` to flagged rows: whether another row with a smaller doc_id has exactly the same text."""
    blocks = min(flagged.count() * CELLS_EACH // BLOCK_CELLS + 1, MOST_BLOCKS)
    sketch = stored(shared_cells(flagged, blocks), "shared-cells")
    first = _may_repeat(docs.select("doc_id", "text", "text_hash"), sketch, blocks).groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"))
    first = stored(first.select("doc_id", "text_hash").where("doc_id is not null"), "first-ids")
    later = _may_repeat(flagged.where("doc_id is not null"), sketch, blocks).select("doc_id", "text_hash").distinct()
    later = stored(later.join(first, ["doc_id", "text_hash"], "left_anti"), "repeated-ids")
    return flagged.join(sized(later).withColumn("repeats", F.lit(True)), ["doc_id", "text_hash"], "left").withColumn(
        "repeats", F.coalesce("repeats", F.lit(False)))


def order_effects(masked: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, from rows (part, mask, good, toxic).

    Bit k of mask tells whether the row fails the k-th of ``filters``; good and toxic are booleans.  Returns, for each
    part, order and step: kept, removed, redundant (fails, but is gone already), unique_fails (fails nothing else),
    good_lost and toxic_lost (of those removed), and shapley, what the filter removes over all orders together.
    """
    counts = masked.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = ["".join(order) for order in itertools.permutations(filters)]
    bit = f"shiftleft(1, instr('{filters}', letter) - 1)"
    steps = parts.withColumn("filter_order", F.explode(F.lit(orders))).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "letter")).select(
        "part", "masks", "filter_order", (F.col("before") + 1).alias("step"), F.expr(bit).alias("own"), F.expr(
            f"aggregate(split(left(filter_order, before), ''), 0, (s, letter) -> s | if(letter = '', 0, {bit}))").alias("gone"))

    def total(field: str, having: str) -> Column:
        return F.expr(f"aggregate(filter(masks, m -> {having}), 0L, (s, m) -> s + {field})")

    fails, here = "(m.mask & own) != 0", "(m.mask & own) != 0 and (m.mask & gone) = 0"
    return steps.select(
        "part", "filter_order", "step", total("m.n", "(m.mask & (own | gone)) = 0").alias("kept"), total("m.n", here).alias("removed"),
        total("m.n", f"{fails} and (m.mask & gone) != 0").alias("redundant"), total("m.n", "m.mask = own").alias("unique_fails"),
        total("m.good", here).alias("good_lost"), total("m.toxic", here).alias("toxic_lost"),
        # of a document's failing filters, each comes first in an equal share of all orders
        total(f"m.n * {len(orders)} div bit_count(m.mask)", fails).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit how five filters interact on whole texts (doc_id long, text, source), in all 120 orders.

    A document fails A with under 200 words, B if under half of its words are different, C if over 2 % of its
    characters are A-Z, D with any of #$%&*|, and E if a row with a smaller doc_id has the same text.  Words are
    runs of characters other than the space and tab to carriage return; case matters.  ``labels``: doc_id, quality
    and toxic; a document counts as good or toxic if any of its labels is 1.

    Returns the counts of ``order_effects`` per source as ``part``, zeros included.  A null text counts as empty, a
    null source as "".  Repeated rows count each; only a smaller doc_id makes a repeat, so rows that share theirs
    don't fail E by each other, and a row without doc_id never does.  Without documents there are no rows.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    flagged = flag_repeats(docs, stored(text_failures(docs), "text-failures"))
    marks = labels.groupBy(F.col("doc_id").cast("long")).agg(
        F.coalesce(F.bool_or(F.expr("quality = 1")), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.expr("toxic = 1")), F.lit(False)).alias("toxic"))
    marks = marks.where("good or toxic")
    repeats = F.col("repeats").cast("int") * (1 << FILTERS.index("E"))
    return order_effects(flagged.join(marks, "doc_id", "left").select("part", (F.col("mask") + repeats).alias("mask"), "good", "toxic"))
