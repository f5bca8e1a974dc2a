"""Paged API responses: which pages a run reads, and how complete each response is.

A response is read page by page from offset 0 in steps of the page size;
reading stops at the first page that comes back empty, so pages past a gap
are never requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 50


def read_pages(feed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(fetched_at, page_offset) of the pages a sequential reader gets before
    the first empty page of each response.

    A reader asks for offsets 0, page_size, 2 * page_size, ... The first
    offset it finds empty is the least of 0 and every present offset plus one
    page that is itself absent; pages below it are read. Computed with an
    anti join and a partial aggregate, so no response is gathered in one task.
    """
    aligned = (feed.select("fetched_at", "page_offset").distinct()
                   .where(F.pmod(F.col("page_offset"), F.lit(page_size)) == 0))
    candidates = aligned.select("fetched_at", (F.col("page_offset") + page_size).alias("page_offset")).unionByName(
        feed.select("fetched_at").distinct().withColumn("page_offset", F.lit(0)))
    empty = candidates.join(aligned, ["fetched_at", "page_offset"], "left_anti")
    first_empty = empty.groupBy("fetched_at").agg(F.min("page_offset").alias("__first_empty"))
    return (aligned.join(first_empty, "fetched_at")
                   .where(F.col("page_offset") < F.col("__first_empty")).select("fetched_at", "page_offset"))


def page_completeness(feed: DataFrame, name: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per response: rows, pages, last offset and rows on it, and whether pages
    are exactly 0, 50, ..., last with every page full but the last."""
    per_page = feed.groupBy("fetched_at", "page_offset").agg(F.count(F.lit(1)).alias("n"))
    per_resp = per_page.groupBy("fetched_at").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pages"),
        F.max("page_offset").alias("last_offset"),
        F.max_by("n", "page_offset").alias("last_page_rows"),
        F.min("page_offset").alias("first_offset"),
        F.sum(F.when(F.pmod(F.col("page_offset"), F.lit(page_size)) != 0, 1).otherwise(0)).alias("misaligned"),
        F.sum(F.when(F.col("n") != page_size, 1).otherwise(0)).alias("short_pages"),
        F.max("n").alias("max_rows"))
    complete = ((F.col("first_offset") == 0) & (F.col("misaligned") == 0)
                & (F.col("last_offset") == (F.col("pages") - 1) * page_size)
                & (F.col("max_rows") <= page_size)
                & (F.col("last_page_rows") >= 1)
                & ((F.col("short_pages") == 0)
                   | ((F.col("short_pages") == 1) & (F.col("last_page_rows") < page_size))))
    return per_resp.select(F.lit(name).alias("feed"), "fetched_at", F.col("rows").cast("long").alias("rows"),
                           F.col("pages").cast("long").alias("pages"), F.col("last_offset").cast("int").alias("last_offset"),
                           F.col("last_page_rows").cast("long").alias("last_page_rows"), complete.alias("complete"))
