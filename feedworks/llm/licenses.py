"""Licence notices in whole texts, found by MinHash and verified by containment.

A text's word shingles are covered by overlapping windows about as long as the notices looked for.
Windows and notices that agree in any MinHash band meet.  The number of bands follows from the least
similarity of a window that holds a notice, so that a notice is missed with a probability of at most
MISS.  Each meeting is verified by the exact share of the notice's shingles found there.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedworks.llm.bytestext import mix, pieces, shingle_hashes, word_hashes, word_spans

#: Probability of missing a notice whose words are there up to the containment asked for.
MISS = 1e-4
#: Of notices that are alike, such as those of two versions, only the best is there: those found within so
#: many words of each other are compared if they share half of the shorter one's shingles.
BESIDE = 256
#: Above any hash that counts.
NEVER = np.uint64(2**64 - 1)
#: Separators between words: ASCII but for digits and letters.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_GNU = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
        "Foundation; either version {} of the License, or (at your option) any later version")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
        "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")

#: Notices by SPDX identifier, as authors commonly write them into a text.
NOTICES = [
    ("AGPL-3.0", "This program " + _GNU.format("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", _BSD.split(":")[0]),  # the beginning alone does not tell which
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                                 "products derived from this software without specific prior written permission. ")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including "
                "all related and neighboring rights, to the extent allowed by law"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program " + _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program " + _GNU.format("General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.1", "This library " + _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library " + _GNU.format("Lesser General Public License", "3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                  "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                  "non-commercial, and by any means"),
]


class _Notices:
    """Notices of one shingle size and similar length, with their MinHashes by band."""

    def __init__(self, size: int, span: int, share: float) -> None:
        self.size, self.step = size, span
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        # A window of 2 * span shingles holds a notice of at least span / 2, less what may be missing.
        least = 1.0 if span == 1 else share * (span / 2) / (2 * span + (1 - share) * span / 2)
        self.bands = 1 if span == 1 else math.ceil(math.log(MISS) / math.log(1 - least))
        self.factors = mix(np.arange(1, self.bands + 1, dtype=np.uint64)) | np.uint64(1)

    def add(self, name: str, shingles: np.ndarray) -> None:
        self.names.append(name)
        self.sets.append(shingles)

    def meetings(self, runs: np.ndarray, begins: np.ndarray, inside: np.ndarray) -> set[tuple[int, int]]:
        """(window, notice) pairs that agree in a band; windows reach over the next begin, if that is ``inside``."""
        found = set()
        for factor in self.factors:
            least = np.minimum.reduceat(np.append(runs * factor, NEVER), begins)
            least[~inside] = NEVER
            if self.step > 1:
                least[:-1] = np.minimum(least[:-1], least[1:])
            own = np.array([(s * factor).min() for s in self.sets])
            for window in np.flatnonzero(np.isin(least, own)):
                found.update((int(window), int(k)) for k in np.flatnonzero(own == least[window]))
        return found


def _grouped(notices: list[tuple[str, str]], size: int, share: float) -> list[_Notices]:
    groups: dict[tuple[int, int], _Notices] = {}
    for name, text in notices:
        for _, data, offsets in pieces(pa.array([text])):
            starts, ends, _ = word_spans(data, offsets, _GAPS)
            words = word_hashes(data, starts, ends)
            if len(words):
                shingles = np.unique(shingle_hashes(words, size))
                key = min(size, len(words)), 1 << (len(shingles) - 1).bit_length()
                groups.setdefault(key, _Notices(*key, share)).add(name, shingles)
    return list(groups.values())


def _alike(groups: list[_Notices]) -> tuple[dict[str, set[str]], dict[str, set[str]]]:
    """For each name, the others with a notice that shares half of the shorter one's shingles with one of its own,
    and those with a notice that holds one of its own and more."""
    every = [(name, shingles) for group in groups for name, shingles in zip(group.names, group.sets)]
    found, wider = defaultdict(set), defaultdict(set)
    for (a, x), (b, y) in itertools.permutations(every, 2):
        if a != b and 2 * len(np.intersect1d(x, y)) >= min(len(x), len(y)):
            found[a].add(b)
            if len(x) < len(y) and np.isin(x, y).all():
                wider[a].add(b)
    return found, wider


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, size: int = 5, share: float = 0.8) -> DataFrame:
    """Find licence ``notices`` (name, text) in whole texts (doc_id, text).

    Words are runs of ASCII digits and letters and of any non-ASCII characters; the case of A-Z does
    not matter.  A notice is found where at least ``share`` of its distinct ``size``-word shingles (its
    whole word sequence, if that is shorter) lie close together.  Returns a row for each document and
    name found: doc_id, license, contained (the largest share) and word, where the window with it
    begins.  Of notices that are alike, only those there in full and the best of the others count (of a tie, the
    last by name), and one that is part of another found there does not.  Texts without notices, null and empty ones give no row; rows that repeat a document each give
    theirs, and other columns are ignored.  A longer list of notices can be read from a table and passed in.
    """
    groups = _grouped(notices, size, share)
    alike, wider = _alike(groups)

    def scan(texts: pa.Array) -> Iterator[tuple[int, str, float, int]]:
        for row, data, offsets in pieces(texts):
            starts, ends, first = word_spans(data, offsets, _GAPS)
            words = word_hashes(data, starts, ends)
            best: dict[int, dict[str, tuple[float, int]]] = defaultdict(dict)
            for group in groups:
                spans = [(a, b - group.size + 1) for a, b in zip(first[:-1], first[1:])]
                spans = [(a, b) for a, b in spans if b > a]
                if not spans:
                    continue
                own = np.concatenate([np.arange(a, b, group.step) for a, b in spans])
                begins = np.union1d(own, [b for _, b in spans])  # what lies between two texts belongs to neither
                runs = shingle_hashes(words, group.size)
                for window, k in group.meetings(runs, begins, np.isin(begins, own)):
                    at = int(begins[window])
                    doc = int(np.searchsorted(first, at, "right")) - 1
                    near = runs[max(first[doc], at - group.step):min(first[doc + 1] - group.size + 1, at + 3 * group.step)]
                    contained = float(np.isin(group.sets[k], near).mean())
                    name, known = group.names[k], best[row + doc]
                    at -= int(first[doc])
                    if contained >= share and (name not in known or (contained, -at) > (known[name][0], -known[name][1])):
                        known[name] = contained, at
            for doc, known in best.items():
                for name, (contained, at) in known.items():
                    if any(other in wider[name] and abs(place - at) <= BESIDE for other, (_, place) in known.items()):
                        continue
                    beside = [(c, other) for other, (c, place) in known.items() if other in alike[name] and name not in wider[other] and abs(place - at) <= BESIDE]
                    if contained == 1.0 or (contained, name) > max(beside, default=(0.0, "")):
                        yield doc, name, contained, at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, contained, at = list(zip(*sorted(scan(batch.column("text"))))) or [(), (), (), ()]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                                   pa.array(contained, pa.float64()), pa.array(at, pa.int64())], names=["doc_id", "license", "contained", "word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, contained double, word long")
