"""Sharding through a fixed number of virtual slots.

A hash puts every record into one of a few thousand slots, whatever the
number of shards.  A small, versioned map says which shard holds each slot.
Rebalancing writes a new version of that map in which only the slots of
overfull shards move; records are never hashed anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestscope.llm.storage import documents, stored
from requestscope.session import list_dir, path_exists, stable_work_dir

SLOTS = 4096
SHARDS = 8
TOLERANCE = 0.001


def virtual_slot(slots: int = SLOTS):
    """Slot of a document.  Documents that lack an id still spread, by their text."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot that has records; needs virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def edit_slot_map(sizes: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None,
                  tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of the slot map: version, virtual_slot, shard, bytes, rows.

    Slots are placed from the largest down.  One stays on its previous shard
    while that has room below the mean plus ``tolerance``; any other goes to
    the shard with the fewest bytes.  The fold runs over one array with an
    entry per slot, whose number is fixed.
    """
    if previous is None:
        known = sizes.withColumns({"was": F.lit(None).cast("int"), "old": F.lit(0)})
    else:
        known = sizes.join(previous.select("virtual_slot", F.col("shard").alias("was"), F.col("version").alias("old")),
                           "virtual_slot", "left")
    items = known.select(F.struct(F.col("bytes"), (-F.col("virtual_slot")).alias("order"), "rows", "was").alias("x"), "old")
    gathered = items.agg(F.sort_array(F.collect_list("x"), asc=False).alias("slots"),
                         (F.coalesce(F.max("old"), F.lit(0)) + 1).alias("version"),
                         (F.sum("x.bytes") / shards * (1 + tolerance)).alias("room"))
    placed = gathered.select("version", F.expr(f"""
        aggregate(slots,
            named_struct('loads', array_repeat(0L, {shards}),
                         'placed', cast(array() as array<struct<virtual_slot int, shard int, bytes bigint, rows bigint>>)),
            (state, x) -> transform(array(
                if(x.was < {shards} and state.loads[x.was] + x.bytes <= room, x.was,
                   cast(array_position(state.loads, array_min(state.loads)) - 1 as int))),
                s -> named_struct(
                    'loads', transform(state.loads, (load, i) -> if(i = s, load + x.bytes, load)),
                    'placed', concat(state.placed, array(named_struct(
                        'virtual_slot', cast(-x.order as int), 'shard', s, 'bytes', x.bytes, 'rows', x.rows)))))[0],
            state -> state.placed)""").alias("placed"))
    return placed.select("version", F.inline("placed"))


def latest_slot_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version below a folder of slot maps, or None.

    Maps of interrupted runs and of empty tables are passed over.
    """
    for name in reversed(list_dir(spark, folder)):
        if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            slot_map = spark.read.parquet(f"{folder}/{name}")
            if not slot_map.isEmpty():
                return slot_map
    return None


def store_next_version(slot_map: DataFrame, folder: str, previous: DataFrame | None) -> DataFrame:
    """Write a slot map beside its earlier versions, which stay as they are, and read it back."""
    last = previous.agg(F.max("version")).first()[0] if previous is not None else None
    path = f"{folder}/{(last or 0) + 1:09d}-{uuid.uuid4().hex}"
    slot_map.write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None,
                    slots: int = SLOTS, map_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Documents with their shard and position, and the stored slot map.

    With a ``map_folder``, the newest map in it is edited (unless ``previous``
    is given) and the next version is stored there: on a later run only the
    slots of shards that have become too full move.

    The first table has ``doc_id``, size (UTF-8 bytes of the text plus one, a
    null text having none), text_crc32, virtual_slot, shard, and position: a
    gapless number from 0 within the shard.  Equal rows take neighbouring
    positions.  An empty table gives two empty tables.
    """
    records = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(slots).alias("virtual_slot"))
    if map_folder and previous is None:
        previous = latest_slot_map(docs.sparkSession, map_folder)
    edited = edit_slot_map(slot_sizes(records), shards, previous)
    slot_map = store_next_version(edited, map_folder, previous) if map_folder else stored(edited, "slot_map")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has one row per slot at most, so it is small whatever the number of documents.
    placed = records.withColumn("at", F.row_number().over(inside) - 1).join(F.broadcast(offsets), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                         (F.col("first") + F.col("at")).cast("long").alias("position")), slot_map


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over the production shards, of nearly equal bytes.

    Each run edits the slot map that the run before it left for these tables.
    """
    placed, _ = shard_documents(documents(spark, tables_dir), map_folder=stable_work_dir(spark, "slot_maps", tables_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
