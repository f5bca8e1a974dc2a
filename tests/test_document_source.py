"""JSON-lines document exports and source spreading."""

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.sources.documents import documents_after, read_documents
from dishflow.sources.tables import spread


def test_json_lines_export_with_time_cursor(spark):
    # User documents below are made up for the test.
    docs = [{"_id": "u1", "name": "Ann", "login": "ann", "registration_ts": "2024-01-01 10:00:00",
             "update_ts": "2024-01-01 10:00:00.250000"},
            {"_id": "u2", "name": "Борис", "login": "boris", "registration_ts": "2024-01-02 10:00:00",
             "update_ts": "2024-01-02 10:00:00"},
            {"_id": "u3", "name": None, "login": "c", "registration_ts": "2024-01-03 10:00:00",
             "update_ts": "2024-01-02 10:00:00"}]
    path = tempfile.mkdtemp(prefix="dishflow-docs-") + "/users.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        for d in docs:
            f.write(json.dumps(d, ensure_ascii=False) + "\n")
    df = read_documents(spark, path, schemas.USER_DOCS)
    rows = {r._id: r for r in df.collect()}
    assert rows["u1"].update_ts == datetime(2024, 1, 1, 10, 0, 0, 250000)
    assert rows["u2"].name == "Борис" and rows["u3"].name is None
    later = documents_after(df, "2024-01-02 10:00:00", "u2")
    assert [r._id for r in later.collect()] == ["u3"]


def test_spread_only_repartitions_few_splits(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one, ["id"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = spark.range(100).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")) + 3)
    assert spread(many, ["id"]).rdd.getNumPartitions() == many.rdd.getNumPartitions()
    assert spread(one, None).rdd.getNumPartitions() == 1
    assert spread(one, []).select(F.count("*")).first()[0] == 100
