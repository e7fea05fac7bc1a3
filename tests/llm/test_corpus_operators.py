"""Filter audit, source mixing and clustering against brute force.  All texts and vectors are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from feedworks.llm.clusters import LARGEST, cluster_vectors, nearest_centroids
from feedworks.llm.filters import audit_filters
from feedworks.llm.mixing import copies_due, mix_sources, shared_targets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n, rng):
    words = [chr(97 + k % 26) * (k % 7 + 1) + str(k) for k in range(400)]
    texts = []
    for _ in range(n):
        text = " ".join(rng.choices(words[:rng.choice([20, 400])], k=rng.choice([0, 5, 199, 200, 250])))
        text = rng.choice([text, text.upper(), text + " |", text + "\x85É\n"])
        texts.append(rng.choice(texts) if texts and rng.random() < 0.4 else text)
    return texts


def _audit(rows, labels):
    """The audit by looking at every document for every order."""
    least = {}
    for doc_id, text, _ in rows:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    masks = defaultdict(list)
    for doc_id, text, source in rows:
        text = text or ""
        words = WORDS.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > least[text]}
        own = [label for i, *label in labels if i == doc_id]
        masks[source or ""].append(({f for f in fails if fails[f]}, any(q == 1 for q, _ in own), any(t == 1 for _, t in own)))
    found, shapley = {}, Counter()
    for part, docs in masks.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                out, gone = [d for d in left if f in d[0]], [d for d in docs if f in d[0] and d[0] & set(order[:step - 1])]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(out)
                found[part, "".join(order), step] = [len(left), len(out), len(gone), sum(d[0] == {f} for d in docs), sum(d[1] for d in out), sum(d[2] for d in out)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_audit_matches_every_order(spark):
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["web", "web", "books", "", None])) for i, t in enumerate(_texts(300, rng) + [None, "", "x " * 70_000])]
    rows += rows[5:8] + [(3, rows[40][1], "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 1)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, mask int").repartition(5)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _audit(rows, labels)
    assert len(found) == 3 * 600


def test_filter_audit_of_rows_without_id_and_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (7, "a", None)], "doc_id long, text string, source string")
    assert {r["removed"] for r in audit_filters(docs, labels).where("substr(filter_order, step, 1) = 'E'").collect()} == {0}
    assert audit_filters(docs.limit(0), labels).collect() == []


def test_targets_stop_at_the_most_copies():
    assert shared_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert shared_targets([10, 500, 90], [5, 2, 1], 3) == pytest.approx([30, 380, 190])
    assert shared_targets([10, 500, 20], [5, 2, 1], 3) == pytest.approx([30, 440, 60])
    assert shared_targets([0, 0], [5, 2], 3) == [0, 0]
    assert shared_targets([], [5], 3) == []
    assert copies_due({1.0: 100, 4.0: 10}, 70, 3) == pytest.approx(0.5)
    assert copies_due({1.0: 100, 4.0: 10}, 180, 3) == pytest.approx(1.5)


def _mixed(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("stretch", [10_000, 4])
def test_mix_meets_targets_with_whole_copies(spark, monkeypatch, stretch):
    monkeypatch.setattr("feedworks.llm.mixing.STRETCH", stretch)
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 3, 10, 40, 3000 if i % 97 == 0 else 20]), rng.choices(["a", "b", "c", None], [1, 30, 9, 2])[0], "clash") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "b", ""), rows[5]], "doc_id long, text string, source string, size string")
    found = _mixed(mix_sources(docs.repartition(7)))
    assert found == _mixed(mix_sources(docs.coalesce(2)))
    assert len(found) == 3002
    sources = {(r[2], r[3]) for r in found}
    total = sum(r[1] for r in found)
    assert sum(size for size, _ in sources) == total and sum(t for _, t in sources) == pytest.approx(total)
    for size, target in sources:
        own = [r for r in found if r[2:4] == (size, target)]
        assert all(r[4] in (0, r[1], 2 * r[1], 3 * r[1]) for r in own)
        whole = target // size
        assert all(whole * r[1] <= r[4] <= (whole + 1) * r[1] for r in own)
        assert target - 45 <= sum(r[4] for r in own) <= target + 1e-6


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "if(id < 2000, 'a', 'b') as source", "if(id % 2 = 0, 3, 1) as liking")
    found = mix_sources(docs, weights=(1, 3), preference="liking").selectExpr("doc_id % 2 as odd", "doc_id < 2000 as a", "taken")
    taken = {(r[0], r[1]): r[2] for r in found.groupBy("odd", "a").sum("taken").collect()}
    assert taken[0, True] == pytest.approx(3 * taken[1, True], rel=0.1)
    assert sum(taken.values()) == pytest.approx(40_000, rel=0.001)
    assert mix_sources(docs.limit(0)).collect() == []


def _clusters(rows, clusters, rounds, size, scale):
    """Rounds of comparing every vector with every centroid."""
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            if own := [v for (_, v), (_, c) in zip(kept, found) if c == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = Counter()
    for distance, k in found:
        inertia[k] += distance
    return sorted((i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for (i, _), (d, k) in zip(kept, found))


def test_clusters_match_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-3, 4, 4) / 4 + rng.choice([0, 5, -5])]) for i in range(400)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [1.0]), (403, [float("nan")] * 4), (404, [float("inf")] * 4), (405, [0.0] * 4), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(6)
    for clusters, rounds in ((16, 3), (500, 1), (1, 2)):
        found = cluster_vectors(docs, clusters, rounds, size=4, scale=8)
        assert sorted(map(tuple, found.collect())) == _clusters(rows, clusters, rounds, 4, 8)
    assert cluster_vectors(docs.limit(0)).collect() == []


def test_nearest_centroid_of_equal_and_extreme_vectors():
    centroids = np.array([[2, 0], [0, 0], [2, 0], [LARGEST, -LARGEST], [-LARGEST, LARGEST]])
    own, distance = nearest_centroids(np.array([[1, 0], [2, 0], [LARGEST, -LARGEST]]), centroids)
    assert own.tolist() == [0, 0, 3] and distance.tolist() == [1, 0, 0]
