"""From raw documents to training pieces: five stages, each stored before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.decontaminate import contaminated_words
from feedworks.llm.jaccard import jaccard_groups
from feedworks.llm.languages import UNKNOWN, fit_languages, predict_languages
from feedworks.llm.pieces import encode_pieces, read_model
from feedworks.llm.quality import fit_quality, text_statistics
from feedworks.llm.shared import sized, stored
from feedworks.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those in ``dropped`` (doc_id), which is sent to the documents if it is small."""
    return docs.join(sized(stored(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: texts that are null or have no letters.

    Every language that documents are labelled with is wanted, so no other prediction drops one.  Without
    any labels there is no model to ask, and all documents with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, predict_languages(docs, model).where(F.col("lang_pred") == UNKNOWN))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as low quality; without any labels all stay."""
    measured = stored(text_statistics(docs), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = fit_quality(measured.join(labels, "doc_id")).score()
    return _without(docs, measured.where(score < 0.5))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one row of every doc_id.

    Of rows that share a doc_id, the first in the order of their columns stays; rows without one all stay.
    """
    groups = stored(jaccard_groups(docs), "copy-groups")
    kept = _without(docs, groups.where("component_id != doc_id"))
    again = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return kept
    once = kept.join(sized(again), "doc_id").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _without(kept, again).unionByName(once)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = contaminated_words(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0 and 20 * n_hit >= n_words"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_pieces(docs, read_model(spark, f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/piece_bpe_32k.model"))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_texts),
    ("copies", keep_one_copy),
    ("contamination", keep_uncontaminated),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, storing what each returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
