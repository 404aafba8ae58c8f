"""Sharding by fixed virtual slots.

A record's key is hashed to one of a few thousand slots, for good. A small table
says which shard holds each slot. Adding a shard or evening out the load edits
that table and stores it as a new version, so only the records of the slots that
moved are copied, and readers may go on with an older version meanwhile.

Defined results: a null text has no bytes, and a null id is a key of its own.
Repeated rows are placed one by one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import materialize, read_table
from procura.llm.numbering import numbered
from procura.sources.paths import list_children, shared_root

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot, in one of its versions."""

    version: int
    shard: tuple[int, ...]

    @property
    def shards(self) -> int:
        return max(self.shard) + 1


def first_map(shards: int, slots: int = SLOTS) -> SlotMap:
    return SlotMap(0, tuple(slot % shards for slot in range(slots)))


def grow(current: SlotMap) -> SlotMap:
    """Add one shard. It takes its fair share of slots, always from the shard that has most."""
    shard, new = list(current.shard), current.shards
    held: list[list[int]] = [[] for _ in range(new)]
    for slot, owner in enumerate(shard):
        held[owner].append(slot)
    for _ in range(len(shard) // (new + 1)):
        shard[max(held, key=len).pop()] = new
    return SlotMap(current.version + 1, tuple(shard))


def rebalance(current: SlotMap, slot_bytes: dict[int, int], tolerance: float = 0.02) -> SlotMap:
    """Move slots from the fullest shard to the emptiest until they differ by little.

    Of the slots that would not overshoot, the largest moves first, so few slots
    move. A single slot that outweighs a shard's fair share stays where it is.
    """
    shard = list(current.shard)
    load = [0] * current.shards
    for slot, owner in enumerate(shard):
        load[owner] += slot_bytes.get(slot, 0)
    fair = sum(load) / len(load)
    while True:
        full, free = max(range(len(load)), key=load.__getitem__), min(range(len(load)), key=load.__getitem__)
        gap = load[full] - load[free]
        fits = [s for s, owner in enumerate(shard) if owner == full and 0 < slot_bytes.get(s, 0) <= gap / 2]
        if gap <= tolerance * fair or not fits:
            return SlotMap(current.version + 1, tuple(shard))
        moved = max(fits, key=lambda s: slot_bytes[s])
        shard[moved] = free
        load[full] -= slot_bytes[moved]
        load[free] += slot_bytes[moved]


def save_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Store one version; a version that exists already is never replaced."""
    spark.createDataFrame(list(enumerate(slot_map.shard)), "slot int, shard int").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored version, or else the newest."""
    if version is None:
        version = max(int(name.partition("=")[2]) for name in list_children(spark, folder)
                      if name.startswith("version="))
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return SlotMap(version, tuple(r["shard"] for r in rows))


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Rows and bytes of each slot, from records with `virtual_slot` and `size`."""
    return records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))


def place(records: DataFrame, slot_map: SlotMap, name: str) -> DataFrame:
    """Add the shard of each record's `virtual_slot` as the column `name`."""
    table = records.sparkSession.createDataFrame(list(enumerate(slot_map.shard)), f"virtual_slot int, {name} int")
    return records.join(F.broadcast(table), "virtual_slot")  # one row a slot, however many records


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and place of every document, and its shard once another one is added.

    The id and the number of shards alone decide on the shard. Both versions of
    the map are stored under the session's shared folder. `slot` is the row's
    gapless place within its shard, `slot_bytes` the size of its virtual slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = materialize(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot"),
        (F.spark_partition_id() % 16).alias("part")))
    maps = f"{shared_root(spark)}/procura/slot-maps/{uuid.uuid4().hex}"
    save_map(spark, maps, first_map(shards))
    save_map(spark, maps, grow(load_map(spark, maps)))
    placed = place(place(records, load_map(spark, maps, 0), "shard"), load_map(spark, maps), "grown_shard")
    # A shard is numbered slot by slot: places within a slot, after all earlier slots.
    loads = slot_loads(records)
    return _slot_places(placed, loads, load_map(spark, maps, 0)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
        "virtual_slot", "slot_bytes")


def _slot_places(placed: DataFrame, loads: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Number the records of each shard from 0, as `slot`."""
    rows = {r["virtual_slot"]: (r["rows"], r["bytes"]) for r in loads.collect()}  # one row a slot
    taken, starts = [0] * slot_map.shards, []
    for slot, (count, size) in sorted(rows.items()):
        starts.append((slot, taken[slot_map.shard[slot]], size))
        taken[slot_map.shard[slot]] += count
    table = placed.sparkSession.createDataFrame(starts, "virtual_slot int, slot_start long, slot_bytes long")
    return numbered(placed, ["virtual_slot"], ["doc_id", "text_crc32", "size"], "nth") \
        .join(F.broadcast(table), "virtual_slot").withColumn("slot", F.col("slot_start") + F.col("nth"))
