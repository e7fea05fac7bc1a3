"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the model's pieces reads a text once.  At every position its
output links name all pieces that end there, and each relaxes the best score known for that
position (Viterbi).  For a unigram model the best path is the encoding.  A byte-pair model has
one path on which every two neighbours survive the merges, so only those neighbours are relaxed.

Texts are cut where no piece of the model reaches across, which is before white space and
punctuation, and each different part is worked out once per Python worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedworks.llm.shared import map_texts

SPACE = "▁"
#: Words kept with their ids in a worker, and the longest of them; beyond that they are worked out again.
KNOWN_WORDS, KNOWN_LENGTH = 200_000, 48
#: What an unknown character costs against the worst piece of a unigram model.
UNKNOWN_PENALTY = 10.0
#: Stand-ins for piece ids: a word's start, and (less a character's code) a character without a piece.
START, UNSEEN = -1, -2
UNMERGED = float("inf")


def _cuts(pieces: Iterable[str]) -> re.Pattern:
    """Finds the parts of a text that no piece reaches across.

    Parts begin at white space and where marks follow other characters.  ``marks`` starts with
    all punctuation and takes in whatever comes right before a mark in some piece.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    if any(b == SPACE != a for a, b in pairs):
        return re.compile(".+", re.DOTALL)
    marks = {c for pair in pairs for c in pair if not c.isalnum()} | set(".,;:!?")
    marks.discard(SPACE)
    while more := {a for a, b in pairs if b in marks and a not in marks and a != SPACE}:
        marks |= more
    marks_set = re.escape("".join(sorted(marks)))
    return re.compile(f"{SPACE}*[^{SPACE}{marks_set}]+|{SPACE}*[{marks_set}]+|{SPACE}+")


class PieceCodec(dict):
    """Ids of words (as the bytes of 32-bit integers) by word, filled as words are met."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        self.processor = SentencePieceProcessor(model_proto=model)
        self.merges = proto.trainer_spec.model_type == TrainerSpec.BPE
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.pieces = [p.piece for p in proto.pieces]
        usable = {p.piece: k for k, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.scores = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.worst = min((self.scores[k] for k in usable.values()), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, k in usable.items():
            self.automaton.add_word(piece, (k, len(piece), self.scores[k]))
        self.automaton.make_automaton()
        self.words = _cuts(usable)
        form = proto.normalizer_spec
        self.plain = form.escape_whitespaces and not (form.precompiled_charsmap or form.remove_extra_whitespaces
                                                      or proto.trainer_spec.treat_whitespace_as_suffix)
        self.letters = {piece for piece in usable if len(piece) == 1}
        self.ranks = {piece: -self.scores[k] for piece, k in usable.items()}
        self.neighbours: dict[int, bool] = {}
        raw = {k: bytes([b]) for b, k in self.bytes.items()}
        control = {k for k, p in enumerate(proto.pieces) if p.type == kinds.CONTROL}
        self.texts = [b"" if k in control else raw.get(k, b" \xe2\x81\x87 " if k == self.unknown else p.replace(SPACE, " ").encode())
                      for k, p in enumerate(self.pieces)]

    def merged(self, parts: list[str]) -> list[str]:
        """Pieces after merging neighbours, the best-scored merge first."""
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, UNMERGED) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == UNMERGED:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merges leave piece ``right`` whole after ``left`` (START: at the word's start)."""
        a, b = [chr(UNSEEN - k) if k < START else self.pieces[k] if k >= 0 else "" for k in (left, right)]
        return self.merged(list(a + b)) == ([a, b] if a else [b])

    def segment(self, word: str) -> list[int]:
        """Piece ids of one word by a single pass over it; UNSEEN - code for an unknown character."""
        steps = self.automaton.iter(word)  # by end, and there by the output links: the longest first
        if not self.letters.issuperset(word):
            unseen = [(i, (UNSEEN - ord(c), 1, self.worst)) for i, c in enumerate(word) if c not in self.letters]
            steps = sorted([*steps, *unseen], key=lambda step: step[0])
        n = len(word)
        last: list[int | None] = [START] + [None] * n
        starts, best = [0] * (n + 1), [0.0] * (n + 1)
        merges, neighbours = self.merges, self.neighbours
        for end, (piece, size, score) in steps:
            at, start = end + 1, end + 1 - size
            before = last[start]
            if before is None:
                continue
            if merges:
                if last[at] is not None:
                    continue  # a merged text has one last piece
                pair = (before << 32) + piece
                fits = neighbours.get(pair)
                if fits is None:
                    if len(neighbours) >= KNOWN_WORDS:
                        neighbours.clear()
                    fits = neighbours[pair] = self.side_by_side(before, piece)
                if not fits:
                    continue
            elif last[at] is not None and best[start] + score <= best[at]:
                continue
            last[at], starts[at], best[at] = piece, start, best[start] + score
        ids, at = [], n
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(word):
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in chr(UNSEEN - piece).encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        packed = array("i", ids).tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.plain:
            text = (SPACE if self.prefixed else "") + text.replace(" ", SPACE)
        else:
            text = self.processor.normalize(text)
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return (text[1:] if self.prefixed and text[:1] == b" " else text).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a SentencePiece model file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts (doc_id, text) with a SentencePiece ``model``.

    Returns doc_id, n_pieces, pieces (ids) and restored: whether decoding gives the text back
    exactly.  That is false only where the model itself loses something, such as a literal
    U+2581, or unknown characters in a model without byte pieces.  A null or empty text has no
    pieces, and restored is null for null.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            packed, restored = [], []
            for value in batch.column("text"):
                text = value.as_py()
                packed.append(codec.encode(text or ""))
                restored.append(None if text is None else codec.decode(np.frombuffer(packed[-1], dtype=np.int32)) == text)
            counts = np.array([len(p) // 4 for p in packed], dtype=np.int32)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts), pieces, pa.array(restored, pa.bool_())],
                                  names=["doc_id", "n_pieces", "pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_pieces int, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn doc_id and pieces (ids) back into doc_id and text; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [None if ids.as_py() is None else codec.decode(np.array(ids.as_py(), dtype=np.int32)) for ids in batch.column("pieces")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_texts(encoded.select("doc_id", "pieces"), run, f"doc_id {kind}, text string")
