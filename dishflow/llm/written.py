"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dishflow.session import new_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, free: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs its running tasks and not the work behind this table.
    With ``free``, Spark removes the shuffled files behind the table as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/data"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true" if free else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
