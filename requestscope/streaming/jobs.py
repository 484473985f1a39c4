"""Streaming operators over the request-message stream, audit records and label edits.

All of them are Structured Streaming queries with checkpoints.  Keyed state
is bounded by watermarks on ``received_at`` except the audit-record
deduplication, which must remember every transaction id it has seen.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.functions.timeparse import ntz_literal
from requestscope.operators.corrections import VALID_LABELS, apply_label_corrections
from requestscope.operators.traffic import ROLLING_ROWS, SPIKE_Z, minute_spine, rolling_zscores
from requestscope.session import list_dir
from requestscope.streaming.core import carried_over, latest_versions, versioned_batches

DEDUPE_MICROS = 10 * 60 * 1_000_000
LAST_SEEN = T.StructType([T.StructField("request", T.StringType()), T.StructField("seen", T.LongType())])
REQUEST_FIELDS = ("timestamp", "ip", "method", "path", "query", "body", "headers")
BURST_THRESHOLD = 30
MINUTE_WATERMARK = "2 minutes"


EVENT_TS = "_event_ts"


def with_event_time(events: DataFrame, delay: str = MINUTE_WATERMARK) -> DataFrame:
    """Watermark on the arrival time (watermarks need a TIMESTAMP, not a wall-clock NTZ)."""
    return events.withColumn(EVENT_TS, F.col("received_at").cast("timestamp")).withWatermark(EVENT_TS, delay)


def _minute_window():
    return F.window(EVENT_TS, "1 minute")


def minute_count_stream(events: DataFrame) -> DataFrame:
    """Running message counts per received minute (update mode)."""
    return (with_event_time(events)
                  .groupBy(_minute_window().alias("w"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
                  .select(F.col("w.start").cast("timestamp_ntz").alias("minute"), "requests"))


def ip_minute_count_stream(events: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Per-(ip, minute) counts that reached the burst threshold."""
    counts = (with_event_time(events.where(F.col("ip") != ""))
                    .groupBy("ip", _minute_window().alias("w"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))
    return counts.where(F.col("requests") >= threshold).select(
        "ip", F.col("w.start").cast("timestamp_ntz").alias("minute"), "requests")


MINUTE_SCHEMA = T.StructType([T.StructField("minute", T.TimestampNTZType()), T.StructField("requests", T.LongType())])
BURST_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("minute", T.TimestampNTZType()),
                             T.StructField("requests", T.LongType())])
SPIKE_SCHEMA = T.StructType([T.StructField("minute", T.TimestampNTZType()), T.StructField("requests", T.LongType()),
                             T.StructField("baseline_z", T.DoubleType())])


def start_requests_per_minute(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    return versioned_batches(minute_count_stream(events), sink, checkpoint, "update", available_now=available_now)


def read_requests_per_minute(spark: SparkSession, sink: str) -> DataFrame:
    return latest_versions(spark, sink, ["minute"], MINUTE_SCHEMA).orderBy("minute")


def start_ip_burst_alerts(events: DataFrame, sink: str, checkpoint: str, threshold: int = BURST_THRESHOLD,
                          available_now: bool = True):
    """Write each alert once, when the watermark says that its minute is complete."""
    return versioned_batches(ip_minute_count_stream(events, threshold), sink, checkpoint, "append",
                             available_now=available_now)


def read_ip_burst_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written so far."""
    return spark.read.schema(BURST_SCHEMA).parquet(sink).select(*BURST_SCHEMA.fieldNames())


def open_ip_bursts(spark: SparkSession, checkpoint: str, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Bursts in the last minutes of a stopped stream, read from its state.

    Their alerts are still to come: the stream writes them when it goes on.
    """
    counts = spark.read.format("statestore").load(checkpoint)
    ip, window = (F.col("key")[f] for f in counts.schema["key"].dataType.fieldNames())
    requests = F.col("value")[counts.schema["value"].dataType.fieldNames()[0]]
    return counts.where(requests >= threshold).select(
        ip.alias("ip"), window["start"].cast("timestamp_ntz").alias("minute"), requests.alias("requests"))


def next_spikes(recent: DataFrame, closed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts among newly closed minutes, and the last ten minutes for those to come.

    ``recent`` holds the ten minutes before; minutes without messages count as 0.
    """
    spark = closed.sparkSession
    known = recent.unionByName(closed)
    first, last = known.agg(F.min("minute"), F.max("minute")).first()
    before = recent.agg(F.max("minute")).first()[0]
    if first is None:
        return closed.select("minute", "requests", F.lit(0.0).alias("baseline_z")), recent
    dense = minute_spine(spark, first, last).join(known, "minute", "left").select(
        "minute", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))
    new = F.lit(True) if before is None else F.col("minute") > ntz_literal(before)
    spikes = rolling_zscores(dense).where(new & (F.col("baseline_z") > SPIKE_Z)).select("minute", "requests", "baseline_z")
    return spikes, dense.where(F.col("minute") > ntz_literal(last - dt.timedelta(minutes=ROLLING_ROWS)))


def start_traffic_spike_alerts(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write each alert once, when the watermark says that its minute is complete.

    Every batch leaves the last ten minutes to the next one, so nothing older is read again.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = batch.persist()
        try:
            if closed.isEmpty():
                return
            spikes, last = next_spikes(carried_over(spark, f"{sink}/recent", batch_id, MINUTE_SCHEMA), closed)
            spikes.write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}")
            last.write.mode("overwrite").parquet(f"{sink}/recent/batch_id={batch_id}")
        finally:
            closed.unpersist()

    writer = minute_count_stream(events).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_traffic_spike_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written so far."""
    if not list_dir(spark, f"{sink}/alerts"):
        return spark.createDataFrame([], SPIKE_SCHEMA)
    return spark.read.schema(SPIKE_SCHEMA).parquet(f"{sink}/alerts").select(*SPIKE_SCHEMA.fieldNames())


def open_traffic_spikes(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Spikes in the last minutes of a stopped stream, read from its state; the stream writes them when it goes on."""
    counts = spark.read.format("statestore").load(checkpoint)
    window = F.col("key")[counts.schema["key"].dataType.fieldNames()[0]]
    requests = F.col("value")[counts.schema["value"].dataType.fieldNames()[0]]
    still_open = counts.select(window["start"].cast("timestamp_ntz").alias("minute"), requests.alias("requests"))
    return next_spikes(carried_over(spark, f"{sink}/recent", sys.maxsize, MINUTE_SCHEMA), still_open)[0]


def slots_of_requests(events: DataFrame) -> DataFrame:
    """One row for each distinct request (all seven fields) and ten-minute slot.

    Has the slot's first message and the first and last arrival.  Of equal
    messages in one slot only the first can be new, so a request that arrives
    very often is one row a slot before anything is compared.
    """
    headers = F.array_sort(F.map_entries("headers")).alias("headers")
    request = F.sha2(F.to_json(F.struct(*[headers if c == "headers" else F.col(c) for c in REQUEST_FIELDS])), 256)
    keyed = events.select(request.alias("request"), F.unix_micros(F.col("received_at").cast("timestamp")).alias("at"),
                          F.struct(*events.columns).alias("message"))
    return keyed.groupBy("request", F.floor(F.col("at") / DEDUPE_MICROS).alias("slot")).agg(
        F.min_by("message", "at").alias("message"), F.min("at").alias("first"), F.max("at").alias("last"))


def new_messages(slots: DataFrame, recent: DataFrame) -> DataFrame:
    """Messages without an equal one at most 10 minutes earlier; ``recent`` has the last arrivals before the batch."""
    before = F.lag("last").over(Window.partitionBy("request").orderBy("slot"))
    compared = slots.withColumn("before", before).join(recent, "request", "left")
    previous = F.greatest("before", "seen")
    return compared.where(previous.isNull() | (F.col("first") - previous > DEDUPE_MICROS)).select("message.*")


def start_dedupe_request_events(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Store every batch's new messages, and leave the last ten minutes' arrivals to the next batch."""
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        slots = slots_of_requests(batch).persist()
        try:
            recent = carried_over(spark, f"{sink}/recent", batch_id, LAST_SEEN)
            new_messages(slots, recent).write.mode("overwrite").parquet(f"{sink}/messages/batch_id={batch_id}")
            seen = recent.unionByName(slots.select("request", F.col("last").alias("seen")))
            newest = seen.agg(F.max("seen")).first()[0] or 0
            (seen.where(F.col("seen") >= newest - DEDUPE_MICROS).groupBy("request").agg(F.max("seen").alias("seen"))
             .write.mode("overwrite").parquet(f"{sink}/recent/batch_id={batch_id}"))
        finally:
            slots.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_deduped_events(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    if not list_dir(spark, f"{sink}/messages"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/messages").select(*schema.fieldNames())


def valid_correction_batches(corrections: DataFrame) -> DataFrame:
    """Per micro-batch: the winning valid correction of each id in it."""
    valid = corrections.where(F.col("label").isin(list(VALID_LABELS)) & F.col("id").isNotNull())
    return valid.select("id", "label", "seq")


def start_label_corrections_upsert(corrections: DataFrame, sink: str, checkpoint: str,
                                   available_now: bool = True):
    """Merge-on-read upsert: each batch stores its valid corrections under its
    batch id; the corrected log applies every stored correction (highest seq wins)."""
    return versioned_batches(valid_correction_batches(corrections), sink, checkpoint, "append",
                             available_now=available_now)


def read_corrected_log(log: DataFrame, sink: str) -> DataFrame:
    spark = log.sparkSession
    if not [n for n in list_dir(spark, sink) if n.startswith("batch_id=")]:
        return log
    stored = spark.read.parquet(sink).select("id", "label", "seq")
    return apply_label_corrections(log, stored)
