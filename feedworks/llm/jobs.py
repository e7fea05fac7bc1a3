"""Jobs on stored tables: each reads whole tables, applies one operator, and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.clusters import cluster_vectors
from feedworks.llm.decontaminate import contaminated_words
from feedworks.llm.filters import audit_filters
from feedworks.llm.jaccard import jaccard_groups
from feedworks.llm.languages import fit_languages, predict_languages
from feedworks.llm.licenses import license_notices
from feedworks.llm.mixing import mix_sources
from feedworks.llm.neighbours import nearest_vectors
from feedworks.llm.pieces import encode_pieces, read_model
from feedworks.llm.quality import fit_quality, text_statistics
from feedworks.llm.shared import stored
from feedworks.llm.tokens import read_ranks, section_tokens
from feedworks.llm.wrappers import page_text
from feedworks.sources.tables import read_table

#: Words of an n-gram, and percent of shared n-grams, from which documents are near copies.
COPY_WORDS, COPY_PERCENT = 3, 90


def _tokenizer(name: str) -> str:
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def _fold(parts: int):
    """A fixed number from 0 to parts - 1 for each doc_id, which splits fitting from held-out rows."""
    return F.expr(f"crc32(cast(doc_id as string)) % {parts}")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document under the SentencePiece model in TOKENIZER_DIR."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), read_model(spark, _tokenizer("piece_bpe_32k.model")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th embedding, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from fitting."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(5) != 0))
    return predict_languages(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with the share of the notice that is there."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document and of each of its lines, from one encoding of the whole text."""
    return section_tokens(read_table(spark, tables_dir, "documents"), read_ranks(spark, _tokenizer("byte_bpe_50k.tiktoken")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items; contaminated from a twentieth of its words."""
    found = contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored page, without the site's frame around it."""
    return page_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, fitted to the labelled ones; a quarter is held out from fitting."""
    measured = stored(text_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(measured.where(_fold(4) != 2).join(labels, "doc_id"))
    scored = measured.select("doc_id", (_fold(4) == 2).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that near copies chain together, by shared word n-grams."""
    return jaccard_groups(read_table(spark, tables_dir, "documents"), COPY_WORDS, COPY_PERCENT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, in every order in which they could run."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which sources weigh 5, 2, 1 and over again."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), most=3)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component embedding with its cluster out of 16, after three rounds."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3)
