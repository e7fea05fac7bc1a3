"""Crawl frontier over stored pages: usable fetches, link edges and breadth-first reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.html import extract, extract_many
from feedworks.session import checkpoint_root


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and an html body."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def usable_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id) of the fetch used for each URL: its latest successful fetch with html.

    Only the narrow columns are aggregated; page bodies never cross a shuffle.
    """
    ok = successful(pages).select("url", "fetched_at", "page_id")
    return ok.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def extract_usable(pages: DataFrame, kind: str, fetches: DataFrame | None = None) -> DataFrame:
    """Extract from every successful fetch where it is stored, then keep the used fetches.

    Parsing in place and filtering the (much smaller) records avoids moving html between
    executors; a URL fetched twice is parsed twice, which costs far less than a shuffle.
    """
    fetches = usable_fetches(pages) if fetches is None else fetches
    return extract(successful(pages), kind).join(fetches.select("page_id"), "page_id", "left_semi")


def extract_usable_many(pages: DataFrame, kinds: list[str], fetches: DataFrame) -> dict[str, DataFrame]:
    """Several record kinds from one parse of every successful fetch, kept for used fetches."""
    found = extract_many(successful(pages), kinds)
    return {k: df.join(fetches.select("page_id"), "page_id", "left_semi") for k, df in found.items()}


def edges_from_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Distinct (url, target) edges from next-link rows of the used fetches."""
    return links.join(fetches, "page_id").select("url", "target").distinct()


def link_edges(pages: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Distinct (url, target) next-link edges of the used fetches."""
    fetches = usable_fetches(pages) if fetches is None else fetches
    return edges_from_links(extract_usable(pages, "next_links", fetches), fetches)


def reachable_urls(seeds: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Reach from ``seeds`` (column ``url``) over ``edges`` (url -> target), at most ``max_hops`` links far.

    Returns (url, hops) with the least hop count.  Every round doubles the distance: with all
    URLs less than n links away known, jumps of exactly n links lead to those less than 2 n away.
    Rounds thus grow with the logarithm of the longest chain.  As distances have no gaps, a round
    that finds nothing new is the last, also on cycles.  A URL has one jump a round on a plain
    chain, and more only where pages link to two others.
    """
    checkpoint_root(seeds.sparkSession)
    reached = seeds.select("url").distinct().withColumn("hops", F.lit(0)).checkpoint()
    jumps, length = edges.select("url", "target").distinct().checkpoint(), 1
    while max_hops is None or length <= max_hops:
        ahead = reached.join(jumps, "url").select(F.col("target").alias("url"), (F.col("hops") + length).alias("hops"))
        if max_hops is not None:
            ahead = ahead.filter(F.col("hops") <= max_hops)
        ahead = ahead.groupBy("url").agg(F.min("hops").alias("hops")).join(reached, "url", "left_anti").checkpoint()
        if ahead.isEmpty():
            break
        reached = reached.union(ahead)
        onward = jumps.select(F.col("url").alias("target"), F.col("target").alias("next"))
        jumps, length = jumps.join(onward, "target").select("url", F.col("next").alias("target")).distinct().checkpoint(), 2 * length
    return reached.select("url", F.col("hops").cast("int").alias("hops"))
