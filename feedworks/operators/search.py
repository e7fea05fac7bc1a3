"""Ranked text search over JSON documents, from an inverted index.

The index is one dataset of two kinds of rows.  ``posting`` rows say how often a term occurs in a
document and how many tokens the document has; one ``corpus`` row holds the number of documents and
of all their tokens.  Kept in the order of terms, a search reads the rows of its own terms only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import parse_object
from feedworks.operators.documents import TOKEN_SPLIT

#: How soon repeats of a term stop counting, and how much a document's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def text_tokens(source: Column | str) -> Column:
    """Lower-cased tokens of all string values of a JSON object, nested ones included, keys excluded.

    The parsed body is written out again, where escapes stand for marks and controls only and a colon
    follows every key at once, so its strings can be told apart without walking through the levels.
    """
    plain = F.regexp_replace(F.to_json(parse_object(source)), r"\\(u[0-9a-fA-F]{4}|.)", " ")
    strings = F.filter(F.regexp_extract_all(plain, F.lit('"[^"]*":?'), F.lit(0)), lambda s: ~s.endswith(":"))
    return F.filter(F.split(F.lower(F.array_join(strings, " ")), TOKEN_SPLIT), lambda t: t != "")


def index_terms(docs: DataFrame, keys: list[str], body: str = "source") -> DataFrame:
    """The index of documents (``keys``, ``body``): kind, term, ``keys``, occurrences and tokens.

    A body that is not one JSON object has no tokens but counts as a document.
    """
    tokens = docs.select(*keys, F.coalesce(text_tokens(body), F.array().cast("array<string>")).alias("found"))
    # an exploded pair of (tokens, term) keeps the count beside each term without a second pass
    terms = tokens.select(*keys, F.size("found").cast("long").alias("tokens"), F.explode_outer("found").alias("term"))
    postings = terms.where("term is not null").groupBy("term", *keys).agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("tokens").alias("tokens"))
    corpus = tokens.agg(F.count(F.lit(1)).alias("occurrences"), F.coalesce(F.sum(F.size("found")), F.lit(0)).alias("tokens"))
    nothing = [F.lit(None).cast(docs.schema[k].dataType).alias(k) for k in keys]
    columns = ["kind", "term", *keys, "occurrences", "tokens"]
    return postings.withColumn("kind", F.lit("posting")).select(columns).unionByName(
        corpus.select(F.lit("corpus").alias("kind"), F.lit(None).cast("string").alias("term"), *nothing, "occurrences", "tokens"))


def ranked_matches(index: DataFrame, keys: list[str], terms: list[str]) -> DataFrame:
    """``keys`` and score of every document that holds any of ``terms`` (any case; each counts once).

    A term counts more the fewer documents hold it and the more often it occurs for the document's length (BM25).
    """
    wanted = list(dict.fromkeys(t.lower() for t in terms))
    found = index.where((F.col("kind") == "posting") & F.col("term").isin(wanted))
    corpus = index.where("kind = 'corpus'")
    n_docs, mean = corpus.select("occurrences").scalar(), corpus.select(F.col("tokens") / F.col("occurrences")).scalar()
    holders = found.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (n_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = holders.select("term", rarity.alias("rarity"), mean.alias("mean"))
    often = F.col("occurrences") * (SATURATION + 1) / (
        F.col("occurrences") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("tokens") / F.col("mean")))
    return found.join(F.broadcast(weights), "term").groupBy(*keys).agg(F.sum(F.col("rarity") * often).alias("score"))
