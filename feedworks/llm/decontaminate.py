"""Benchmark passages in training documents, found by winnowed word k-gram fingerprints.

Every window of consecutive k-grams keeps its least hash, in documents and benchmark items
alike, so any shared run of WINDOW words holds a fingerprint that both sides kept, at the same
place in the run.  Fingerprints are joined, and each hit is extended word by word along the item.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.shared import BROADCAST_ROWS, lower_ascii, sized, stored

#: Words of a shared run that count as contamination.
WINDOW = 13
#: Words of a fingerprinted k-gram; a window holds PLACES of them.
GRAM = 8
PLACES = WINDOW - GRAM + 1
#: Separators between words: ASCII but for digits and letters.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Keys under which each document passes the fingerprint join once, to keep its word count.
_COUNT_KEYS = 64


def _words(text: Column) -> Column:
    """Words of ``text`` in order; an empty one may stand at either end."""
    return F.split(F.coalesce(text, F.lit("")), _GAPS)


def _grams(hashes: str, size: int) -> str:
    """SQL for a hash of each run of ``size`` words (of what is left, at the end)."""
    return f"transform({hashes}, (h, i) -> -8L & xxhash64({', '.join(['h', *[f'get({hashes}, i + {k})' for k in range(1, size)]])}))"


def _winnowed(df: DataFrame) -> DataFrame:
    """Add ``kept``: for each window of WINDOW ``words``, the least k-gram hash in it.

    The low 3 bits of a kept hash tell the k-gram's place in the window.  Of equal hashes the
    first wins, so the choice depends on nothing outside the window.
    """
    least = ", ".join(["g", *[f"get(grams, i + {k}) + {k}" for k in range(1, PLACES)]])
    return (df.withColumn("hashes", F.expr("transform(words, w -> xxhash64(lower(w)))"))
            .withColumn("grams", F.expr(_grams("hashes", GRAM)))
            .withColumn("kept", F.expr(f"slice(transform(grams, (g, i) -> least({least})), 1, "
                                       f"greatest(size(grams) - {WINDOW - 1}, 0))")))


def _placed(kept: str = "kept") -> list[Column]:
    """Columns key and at (the k-gram's first word) of exploded windows (i, kept)."""
    return [F.expr(f"{kept} & -8L").alias("key"), F.expr(f"i + cast({kept} & 7L as int)").alias("at")]


def _anchors(docs: DataFrame, bench: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, item, shift): item word w may be document word w + shift.

    An item that repeats a fingerprint gives no shift: its places would meet every place in the document.  Every document has a row without an item as well.  The outer form of posexplode keeps the
    optimizer from repeating the whole hash expression in a filter below it.
    """
    keys = _winnowed(bench.where(F.size("words") >= WINDOW)).select("item", F.posexplode_outer("kept").alias("i", "kept"))
    keys = keys.where("kept is not null").select("item", *_placed()).groupBy("item", "key").agg(
        F.when(F.min("at") == F.max("at"), F.min("at")).alias("at"))
    counts = bench.sparkSession.range(_COUNT_KEYS).select(F.lit(None).cast("string"), F.col("id") * 8, F.lit(0))
    keys = sized(stored(keys.union(counts).toDF("item", "key", "item_at"), "benchmark-keys"))
    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    ends = "cast(words[0] = '' as int) + cast(size(words) > 1 and element_at(words, -1) = '' as int)"
    rows = _winnowed(split).select("doc_id", F.expr(f"size(words) - ({ends})").alias("n_words"), F.posexplode_outer(F.concat(
        "kept", F.array(8 * F.pmod(F.xxhash64("doc_id"), F.lit(_COUNT_KEYS))))).alias("i", "kept"))
    found = [rows.select("doc_id", "n_words", *_placed()).join(keys, "key")]

    # An item shorter than the window is looked up by its whole length.
    short = bench.where(F.size("words") < WINDOW)
    for size in [r[0] for r in short.select(F.size("words")).distinct().collect()]:
        whole = lambda df: df.withColumn("hashes", F.expr("transform(words, w -> xxhash64(lower(w)))")).withColumn(
            "grams", F.expr(_grams("hashes", size)))
        own = whole(short.where(F.size("words") == size)).select("item", F.col("grams")[0].alias("key"), F.lit(0).alias("item_at"))
        grams = whole(split).select("doc_id", F.lit(0).alias("n_words"), F.posexplode_outer("grams").alias("at", "key"))
        found.append(grams.select("doc_id", "n_words", "key", "at").join(sized(stored(own, "benchmark-keys")), "key"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id", "item", F.expr("if(item is null, 0, at - item_at)").alias("shift")).agg(F.max("n_words").alias("n_words"))


def _repeated_runs(docs: DataFrame, bench: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows (doc_id, item, hit) for ``pairs`` of them, by looking up every window of the document among the item's.

    A window of words that repeat over and over is there once, so the work grows with the document alone.
    """
    windows = lambda df: df.withColumn("hashes", F.expr("transform(words, w -> xxhash64(lower(w)))")).withColumn(
        "windows", F.expr(f"slice({_grams('hashes', WINDOW)}, 1, greatest(size(hashes) - {WINDOW - 1}, 0))"))
    own = windows(bench.join(pairs.select("item").distinct(), "item", "left_semi")).select("item", F.explode("windows").alias("window")).distinct()
    split = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("words"))
    there = windows(split).select("doc_id", F.posexplode("windows").alias("at", "window")).join(pairs, "doc_id").join(own, ["item", "window"])
    return there.groupBy("doc_id", "item").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("at", F.col("at") + WINDOW - 1)))).alias("hit"))


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Measure how much of each document repeats benchmark items.

    ``docs``: doc_id long (unique, not null), text string.  ``items``: item_id, text string.
    Words are runs of ASCII digits and letters and of any non-ASCII characters, compared with
    A-Z lower-cased.  A document word is hit when it lies in an occurrence of WINDOW consecutive
    words of an item, or of a whole item that is shorter.  Returns one row per document: doc_id,
    n_words long, n_hit long and items, the sorted ids (as strings) of the items that occur.
    Null texts have no words, items without words never occur, repeated items count once by id,
    and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    bench = items.select(F.col("item_id").cast("string").alias("item"),
                         F.array_remove(_words(lower_ascii(F.col("text"))), "").alias("words"))
    bench = stored(bench.where("item is not null and size(words) > 0").distinct(), "benchmark-words")
    anchors = stored(_anchors(docs, bench), "anchors")

    lengths = bench.select("item", F.size("words").alias("length"), F.col("words").alias("item_words"))
    again = stored(anchors.where("item is not null and shift is null").select("doc_id", "item").distinct(), "repeated-fingerprints")
    spots = anchors.where("item is not null and shift is not null").join(lengths.select("item", "length").distinct(), "item")
    few = spots.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS  # each a short id and two numbers
    spots = stored(spots.groupBy("doc_id").agg(F.collect_list(F.struct("item", "shift", "length")).alias("spots")), "spots")
    words = docs.join(F.broadcast(spots) if few else spots, "doc_id").select("doc_id", _words(lower_ascii(F.col("text"))).alias("words"), "spots")
    along = words.select("doc_id", "words", F.explode("spots").alias("s")).select(
        "doc_id", "s.item", "s.shift", F.expr("transform(sequence(0, s.length - 1), j -> if(s.shift + j < 0, null, get(words, s.shift + j)))").alias("beside"))
    same = along.join(lengths, (along["item"] == lengths["item"]) & (F.size("beside") == lengths["length"])).select(
        "doc_id", along["item"], "shift", F.least("length", F.lit(WINDOW)).alias("run"),
        F.zip_with("item_words", "beside", lambda a, b: a.eqNullSafe(b)).alias("same"))
    begins = same.withColumn("begins", F.expr(
        "filter(sequence(0, size(same) - run), j -> forall(slice(same, j + 1, run), x -> x))")).where("size(begins) > 0")
    hits = begins.select("doc_id", "item", F.expr(
        "array_distinct(flatten(transform(begins, j -> sequence(shift + j, shift + j + run - 1))))").alias("hit"))
    hits = hits.unionByName(_repeated_runs(docs, bench, again)) if not again.isEmpty() else hits
    hits = hits.groupBy("doc_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
                                      F.array_sort(F.collect_set("item")).alias("items"))
    counts = anchors.where("item is null").select("doc_id", F.col("n_words").cast("long"))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
