"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one would cut tokens at their borders and change the total.  Here the
whole text is encoded once, every token keeps its place, and an interval join assigns it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: How text is split before byte pairs merge, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space longer than the pattern's search for their end can take.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file (a base64 token and its rank a line), from any store Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding, one that merges white space as a whole, and the bytes of each token."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    for token, rank in tokens.items():
        sizes[rank] = len(token)
    whole, spaces = [tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=tokens, special_tokens={}) for p in (pattern, r"\s+")]
    return whole, spaces, sizes


def token_ids(text: str, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding) -> list[int]:
    """Ids of the whole text.  Very long white space is cut out as the pattern does: all but its last character, if a word follows."""
    ids, start = [], 0
    for run in LONG_SPACES.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start:run.start()]) + spaces.encode_ordinary(text[run.start():end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def lines_of(text: str) -> list[str]:
    """The lines of ``text``, each with its line break."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    return lines if lines[-1] else lines[:-1]


def assign_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section; both tile the text, and are given by their ends.

    A token that crosses borders counts for the section that holds most of it, and for the
    earliest of those that hold equally much.
    """
    starts = np.concatenate([[0], token_ends])[:-1].astype(np.int64)
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    for at in np.flatnonzero(first != last):
        borders = np.concatenate([[starts[at]], section_ends[first[at]:last[at]], [token_ends[at]]])
        first[at] += int(np.argmax(np.diff(borders)))
    return np.bincount(first, minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Count the tokens of every line of whole texts (doc_id, text).

    Returns one row per document: doc_id, n_tokens, and lines, an array with a struct for each
    line in order: its length in characters (n_chars, with its line break) and its n_tokens.
    The lines' tokens add up to n_tokens.  Null and empty texts have no tokens and no lines.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    lines = pa.list_(pa.struct([("n_chars", pa.int64()), ("n_tokens", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, spaces, sizes = _encoding(shared.value, pattern)
        for batch in batches:
            totals, chars, counts, ends = [], [], [], [0]
            for value in batch.column("text"):
                text = value.as_py() or ""
                tokens = np.cumsum(sizes[np.array(token_ids(text, encoding, spaces), dtype=np.int64)])
                parts = lines_of(text)
                borders = np.cumsum([len(x.encode()) for x in parts], dtype=np.int64)
                totals.append(len(tokens))
                chars.extend(map(len, parts))
                counts.append(assign_tokens(tokens, borders))
                ends.append(ends[-1] + len(parts))
            found = pa.StructArray.from_arrays([pa.array(chars, pa.int64()), pa.array(np.concatenate(counts).astype(np.int64) if counts else [], pa.int64())],
                                               fields=list(lines.value_type))
            yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                                  names=["doc_id", "n_tokens", "lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, lines array<struct<n_chars: long, n_tokens: long>>")
