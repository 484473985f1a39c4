"""Exports, verdict ids and cross tabulation on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestscope.jobs import ingest
from requestscope.operators.profiling import crosstab_counts
from requestscope.plans import datasets
from requestscope.plans.datasets import record_predictions, stand_in_verdicts
from requestscope.sources.day_tables import read_days


def test_crosstab_has_no_limit_on_column_values(spark):
    df = spark.range(10_500).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"))
    cells = crosstab_counts(df, "r", "c")
    assert cells.count() == 21_000 and cells.agg(F.sum("count")).first()[0] == 10_500


def test_export_takes_one_day_by_default(spark, data_dir):
    rows = ingest.export_labeled_requests(spark, f"{data_dir}/sf0.001", end_day=dt.date(2024, 4, 1))
    assert {r["day"] for r in rows.select("day").distinct().collect()} == {dt.date(2024, 4, 1)}


def test_rerun_replaces_exactly_its_days(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/prediction_log.parquet")
    days = datasets.day_range(dt.date(2024, 4, 1), dt.date(2024, 4, 3))

    def export(rows, end, back):
        found = datasets.export_labeled_requests(rows, end, back)
        datasets.write_day_partitions(found, scratch, datasets.day_range(end - dt.timedelta(days=back - 1), end))
        return found.drop("_ts").schema

    def counts():
        return {r["day"]: r["count"] for r in read_days(spark, scratch, schema).groupBy("day").count().collect()}

    schema = export(log, days[2], 3)
    before = counts()
    assert set(before) == set(days)
    earlier = read_days(spark, scratch, schema)
    export(log.where(F.col("timestamp").startswith("2024-04-03")), days[2], 2)  # all rows of 2 April are gone
    assert counts() == {days[0]: before[days[0]], days[2]: counts()[days[2]]}
    assert earlier.count() == sum(before.values())  # whoever reads meanwhile keeps the version it began with


def test_ranges_without_rows_give_no_rows(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    empty = ingest.export_labeled_requests(spark, tables, end_day="2031-01-01")
    assert empty.count() == 0 and empty.columns == ingest.export_labeled_requests(spark, tables, "2024-04-01").columns
    log = spark.read.parquet(f"{tables}/prediction_log.parquet")
    day = dt.date(2031, 1, 1)
    assert datasets.daily_feature_refresh(log, day, day, scratch).count() == 0


def test_day_that_loses_its_rows_disappears(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/prediction_log.parquet")
    assert datasets.daily_feature_refresh(log, *DAYS, scratch).where(F.col("day") == DAYS[0]).count() > 0
    unlabelled = log.withColumn("label", F.when(~F.col("timestamp").startswith("2024-04-01"), F.col("label")))
    left = datasets.daily_feature_refresh(unlabelled, *DAYS, scratch)
    assert {r["day"] for r in left.select("day").distinct().collect()} == {dt.date(2024, 4, 2), DAYS[1]}


def test_latest_or_given_day_is_loaded(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    latest = ingest.load_day_export(spark, tables)
    everything = ingest.export_labeled_requests(spark, tables)
    last = everything.agg(F.max("day")).first()[0]
    assert _rows(latest) == _rows(everything.where(F.col("day") == last))
    given = ingest.load_day_export(spark, tables, "2024-04-01")
    assert _rows(given) == _rows(ingest.export_labeled_requests(spark, tables, "2024-04-01"))
    with pytest.warns(UserWarning, match="2031-01-01"):
        assert ingest.load_day_export(spark, tables, "2031-01-01").count() == 0


def test_jobs_read_the_stored_feature_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    stored = ingest.build_training_features(spark, tables)
    assert _rows(ingest.training_features(spark, tables)) == _rows(stored)
    assert _rows(ingest.build_training_features(spark, tables)) == _rows(stored)


def test_second_append_takes_new_ids(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    records = stand_in_verdicts(spark.read.parquet(f"{tables}/request_export.parquet"))
    log = spark.read.parquet(f"{tables}/prediction_log.parquet")
    for _ in range(2):
        stored = record_predictions(records, log, f"{scratch}/log", f"{scratch}/rejected")
    assert stored.count() == stored.select("id").distinct().count()


DAYS = dt.date(2024, 4, 1), dt.date(2024, 4, 3)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_replaces_a_day_when_labels_change(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/prediction_log.parquet")
    before = _rows(datasets.daily_feature_refresh(log, *DAYS, scratch))
    relabelled = log.withColumn("label", F.when(F.col("label").isNotNull(), "Attack"))
    after = datasets.daily_feature_refresh(relabelled, *DAYS, scratch)
    assert {r["label"] for r in after.select("label").distinct().collect()} == {1}
    assert after.count() == len(before)
    assert _rows(datasets.daily_feature_refresh(log, *DAYS, scratch)) == before


def test_stopped_refresh_goes_on_at_the_first_unfinished_day(spark, data_dir, scratch, monkeypatch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/prediction_log.parquet")
    write, written = datasets.write_day_partitions, []

    def stops_at_the_second_day(df, path, **settings):
        if len(written) == 1:
            written.append("stopped")
            raise RuntimeError("lost the cluster")
        write(df, path, **settings)
        written.append({r["day"] for r in df.select("day").distinct().collect()})

    monkeypatch.setattr(datasets, "write_day_partitions", stops_at_the_second_day)
    with pytest.raises(RuntimeError):
        datasets.daily_feature_refresh(log, *DAYS, f"{scratch}/a", chunk_days=1)
    resumed = datasets.daily_feature_refresh(log, *DAYS, f"{scratch}/a", chunk_days=1)
    assert written == [{DAYS[0]}, "stopped", {dt.date(2024, 4, 2)}, {DAYS[1]}]
    assert _rows(resumed) == _rows(datasets.daily_feature_refresh(log, *DAYS, f"{scratch}/b"))
