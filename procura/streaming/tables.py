"""Keyed tables kept current by appending each micro-batch to a folder of its own.

A table holds ``<path>/batches/<batch id>-<token>`` with the rows of one
micro-batch and, now and then, ``<path>/compacted/<batch id>-<token>`` with the
current rows of everything up to that batch. Spark marks a folder complete as its
last step and readers pass over the others, so a failure at any point loses
nothing: stored rows are never overwritten, and a replayed batch finds its folder
complete or writes it again.

The cost of storing a batch follows the batch. Compaction waits until the batches
since the last one (or since the first batch) hold half as many bytes as what they
follow, so rewriting stays in proportion to what arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from procura.operators.versions import latest_per_key
from procura.sources.paths import exists, folder_bytes, list_children, remove_own_output

MAX_BATCHES = 200  # folders read beside the compacted one, however small they are


def complete_folders(spark: SparkSession, root: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """Complete folders ``<root>/<batch id>-<token>`` by batch id, for ids between `after` and `before`."""
    found: dict[int, str] = {}
    if exists(spark, root):
        for name in sorted(list_children(spark, root)):
            batch_id = int(name.split("-", 1)[0])
            if batch_id > after and (before is None or batch_id < before) \
                    and exists(spark, f"{root}/{name}/_SUCCESS"):
                found[batch_id] = f"{root}/{name}"
    return found


class KeyedTable:
    """The newest row per `key`, in the order `newest_first`, of all micro-batches appended."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 newest_first: Callable[[], list[Column]]):
        self.spark, self.path, self.schema, self.key, self.newest_first = spark, path, schema, key, newest_first
        self._token = uuid.uuid4().hex[:8]
        self._written: dict[str, int] = {}  # folders written by this object, with their batch ids

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store the newest row per key of one micro-batch, unless a replay finds it stored."""
        if not complete_folders(self.spark, f"{self.path}/batches", batch_id - 1, batch_id + 1):
            newest = latest_per_key(rows.select(*self.schema.fieldNames()), [self.key], self.newest_first())
            self._write(newest, "batches", batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """The rows stored for one micro-batch."""
        return self._read([complete_folders(self.spark, f"{self.path}/batches")[batch_id]])

    def current(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The newest row per key, of the batches `before` an id and for the keys in `keys` when given."""
        compacted, since = self._parts(before)
        folders = [*compacted, *since]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self._read(folders)
        if keys is not None:
            wanted = keys.select(keys[self.key].alias("_wanted")).distinct()
            rows = rows.join(wanted, rows[self.key].eqNullSafe(wanted["_wanted"]), "left_semi")
        return rows if len(folders) == 1 else latest_per_key(rows, [self.key], self.newest_first())

    def compact(self, batch_id: int) -> None:
        """Write the current rows to one folder when enough batches have gathered since the last time.

        Call it when all work on micro-batch `batch_id` is stored. Readers may still use the
        folders replaced now, so only those replaced the time before are removed, and of
        these only the ones this object wrote.
        """
        compacted, since = self._parts(batch_id + 1)
        first, *later = [*compacted, *since]
        added = sum(folder_bytes(self.spark, f) for f in later)
        if not later or (2 * added < folder_bytes(self.spark, first) and len(later) < MAX_BATCHES):
            return
        self._write(self.current(before=batch_id + 1), "compacted", batch_id)
        if compacted:
            kept_from = max(complete_folders(self.spark, f"{self.path}/compacted", before=batch_id))
            for folder, written_for in list(self._written.items()):
                if written_for <= kept_from and folder not in compacted:
                    remove_own_output(self.spark, folder)
                    del self._written[folder]

    def _parts(self, before: int | None) -> tuple[list[str], list[str]]:
        """The newest compacted folder, if any, and the folders of the batches after it."""
        compacted = complete_folders(self.spark, f"{self.path}/compacted", before=before)
        last = max(compacted, default=-1)
        since = complete_folders(self.spark, f"{self.path}/batches", last, before)
        return [compacted[last]] if compacted else [], list(since.values())

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{self.path}/{kind}/{batch_id:012d}-{self._token}"
        rows.write.mode("errorifexists").parquet(folder)
        self._written[folder] = batch_id
