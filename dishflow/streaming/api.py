"""Weeks of the paged service, streamed into a staged table and a log of what was asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.operators.merge import upsert
from dishflow.plans.jobs import Jobs
from dishflow.streaming.upsert import run_available


def stage_api_weeks(jobs: Jobs, responses: DataFrame, table: str, id_field: str, checkpoint: str) -> DataFrame | None:
    """Take all weeks that have ended since the last run (see ``stream_api_weeks``) into ``table``.

    Returns the log ``<table>_weeks`` of all runs: ``window_from, window_to``, the objects received
    (``deliveries``) and the pages asked for (``requests``); None before any week was read.

    A batch is landed before anything else happens to it. If a run stops between that and the saved
    progress, the next one finds the landed weeks and asks the service for none of them again.
    """
    log = f"{table}_weeks"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        landing = f"{table}_weeks_{epoch}"
        if not jobs.store.exists(landing):
            jobs.store.write(landing, batch)
        landed = jobs.store.read(landing)
        jobs.merge_api_objects(table, landed.where("body is not null").drop("window_from"), id_field)
        read = landed.groupBy("window_from").agg(F.count("body").alias("deliveries"), F.countDistinct("page_offset").alias("requests"))
        read = read.select("window_from", (F.col("window_from") + F.expr("interval 7 days")).alias("window_to"), "deliveries", "requests")
        known = jobs.store.read(log)
        jobs.store.write(log, read if known is None else upsert(known, read, ["window_from"]))

    run_available(responses, on_batch, checkpoint)
    return jobs.store.read(log)
