"""Compaction of partitioned tables, also after a stop at every point."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import types as T
from bursa.sources.tables import read, read_folders

SCHEMA = T.StructType().add("ticker", "string").add("interval", "string").add("period", "integer").add("value", "double")
KEYS = ("interval", "ticker")


@pytest.fixture
def table(spark, tmp_path):
    """Three appends to a few folders, with repeated rows; one folder has one file."""
    path = str(tmp_path / "table")
    rows = [(t, i, p, None if p == 2 else float(p)) for t in ("A.JK", "B C") for i in ("daily", "yearly") for p in range(5)]
    for part in (rows, rows[:7], rows[3:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").partitionBy(*KEYS).parquet(path)
    spark.createDataFrame([("ONE", "daily", 1, 1.0)], SCHEMA).write.mode("append").partitionBy(*KEYS).parquet(path)
    return path


def _rows(spark, path):
    return Counter(map(tuple, read(spark, path, SCHEMA).select(*SCHEMA.fieldNames()).collect()))


def _files(path):
    return {d: sorted(os.path.basename(f) for f in glob.glob(f"{glob.escape(d)}/*.parquet")) for d in glob.glob(f"{path}/interval=*/ticker=*")}


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    path = str(tmp_path / "many")
    rows = spark.range(80).selectExpr("concat('T', id) as ticker", "'daily' as interval", "1 as period", "1.0D as value")
    rows.coalesce(1).write.partitionBy(*KEYS).parquet(path)
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    try:
        found = read_folders(spark, path, SCHEMA)
    finally:
        context._jsc.clearJobGroup()
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 2 * context.defaultParallelism
    assert found.count() == 80
