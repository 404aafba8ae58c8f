"""Versioned output folders: each run writes a new folder, then marks it committed.

An output target holds ``<target>/runs/<run id>/...``. A run writes only into
its own fresh folder and, once every file is in place, writes a small
``committed`` marker. Readers take the newest committed run, so they never see
a half-written output, a failed run leaves the previous one readable, and no
earlier output is ever deleted or overwritten. Run ids sort by start time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from procura.sources.paths import exists, list_children


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_folder(target: str, run_id: str) -> str:
    return f"{target.rstrip('/')}/runs/{run_id}"


def commit_run(spark: SparkSession, target: str, run_id: str) -> None:
    """Mark the run complete; from now on readers of `target` see it."""
    spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc))],
                          "run_id string, committed_at timestamp") \
        .write.mode("errorifexists").parquet(f"{run_folder(target, run_id)}/committed")


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed run under `target`, or None."""
    runs = f"{target.rstrip('/')}/runs"
    if not exists(spark, runs):
        return None
    for run_id in sorted(list_children(spark, runs), reverse=True):
        if exists(spark, f"{run_folder(target, run_id)}/committed/_SUCCESS"):
            return run_folder(target, run_id)
    return None
