"""Every stage of the corpus pipeline, and all of them in a row, on made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "window", "garden", "letter", "summer", "market", "bridge", "winter", "forest", "paper", "silver", "music", "table"]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(n)) + "."


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in texts], SCHEMA).repartition(3)


def _ids(df):
    return sorted(r["doc_id"] for r in df.collect())


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(5)
    passage = _prose(rng, 40)
    texts = [(i, _prose(rng, 60)) for i in range(40)] + [(i, "$$ ## 12 %% " * 30) for i in range(40, 80)]
    texts += [(80, texts[3][1]), (81, passage), (82, None), (83, " 12 "), texts[5]]
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_languages_drop_only_texts_without_letters(spark, tables):
    texts = [(1, "Ein Haus"), (2, "12 !"), (3, None), (4, ""), (5, "é")]
    for lang in (None, "de"):
        kept = pipeline.keep_known_languages(spark, _docs(spark, texts, lang), tables)
        assert _ids(kept) == [1, 5] and kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_quality_drops_what_labels_call_bad(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert set(range(40)) <= set(_ids(pipeline.keep_good_texts(spark, docs, tables))) <= set(range(40)) | {80, 81, 82, 83}


def test_one_row_of_each_group_and_id_stays(spark, tables):
    text = _prose(random.Random(6), 50)
    docs = _docs(spark, [(1, text), (1, text), (2, text), (3, text + " more"), (4, "other"), (5, "b"), (5, "a"), (6, None), (None, "x"), (None, "x")])
    kept = pipeline.keep_one_copy(spark, docs, tables).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept if r["doc_id"]), key=str) == [(1, text), (4, "other"), (5, "a"), (6, None)]


def test_contamination_drops_benchmark_passages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert set(_ids(docs)) - set(_ids(pipeline.keep_uncontaminated(spark, docs, tables))) == {81}


def test_all_stages(spark, tables):
    assert [name for name, _ in pipeline.STAGES] == ["languages", "quality", "copies", "contamination", "pieces"]
    found = pipeline.run(spark, tables)
    assert _ids(found) == list(range(40)) and all(r["restored"] and r["n_pieces"] for r in found.collect())
