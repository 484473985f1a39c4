"""Tables kept as one folder per day, whose days are replaced as a whole.

Every write puts its days into a folder of its own and then adds a small
numbered list that says which folder holds each day.  Readers take the newest
list, so they see either all of a write or nothing of it, and a day that has
lost all its rows is simply no longer listed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from requestscope.session import list_dir, move_new, write_marker

_FOLDER = "stored_day"


def _lists(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name) for name in list_dir(spark, f"{path}/lists") if name.isdigit())


def stored_days(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """Folder of every day that the table holds."""
    versions = _lists(spark, path)
    if not versions:
        return {}
    text = spark.read.text(f"{path}/lists/{versions[-1]}", wholetext=True).first()[0]
    return {dt.date.fromisoformat(day): f"{path}/{folder}" for day, folder in json.loads(text).items()}


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], day_col: str = "day", sort_cols: Sequence[str] = ()) -> None:
    """Store ``df`` as the new content of ``days``; its rows must lie in them.  Other days stay as they are."""
    spark = df.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    version = (_lists(spark, path) or [0])[-1]
    kept = {day: own.removeprefix(f"{path}/") for day, own in stored_days(spark, path).items()}
    # Days of ordinary size get one file each; adaptive execution spreads a large day over several.
    rows = df.withColumn(_FOLDER, df[day_col]).hint("rebalance", _FOLDER).sortWithinPartitions(_FOLDER, *sort_cols)
    rows.drop(*[c for c in df.columns if c.startswith("_")]).write.partitionBy(_FOLDER).parquet(f"{path}/{folder}")
    for day in days:
        kept.pop(day, None)
    for name in list_dir(spark, f"{path}/{folder}"):
        if name.startswith(f"{_FOLDER}="):
            kept[dt.date.fromisoformat(name.removeprefix(f"{_FOLDER}="))] = f"{folder}/{name}"
    listed = json.dumps({day.isoformat(): own for day, own in sorted(kept.items())})
    write_marker(spark, f"{path}/{folder}/_days", listed)
    if not move_new(spark, f"{path}/{folder}/_days", f"{path}/lists/{version + 1}"):
        raise RuntimeError(f"another run has changed the days of {path} in the meantime")


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Rows of the given days, or of all days; days that the table lacks give no rows."""
    folders = stored_days(spark, path)
    wanted = sorted(folders) if days is None else sorted(set(days) & set(folders))
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folders[day] for day in wanted])
