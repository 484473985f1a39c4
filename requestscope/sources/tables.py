"""Schemas and readers of the raw tables.

Readers bind columns by name and cast to a fixed schema, so a file with
extra or reordered columns still reads the same way.  Raw request exports
arrive as CSV text in production; ``read_request_export_csv`` reads them with
an explicit schema so multi-line quoted bodies stay one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTION_LOG_COLUMNS = (
    ("id", "bigint"), ("timestamp", "string"), ("ip", "string"), ("method", "string"),
    ("path", "string"), ("query", "string"), ("body", "string"), ("headers", "string"),
    ("prediction", "string"), ("label", "string"), ("attack_type", "string"),
    ("attack_confidence", "double"), ("created_at", "timestamp_ntz"),
)
REQUEST_EXPORT_COLUMNS = (
    ("id", "bigint"), ("timestamp", "string"), ("created_at", "string"), ("ip", "string"),
    ("method", "string"), ("path", "string"), ("query", "string"), ("body", "string"),
    ("headers", "string"), ("status_code", "string"), ("response_size", "string"),
    ("response_time_ms", "string"), ("label", "string"),
)
REQUEST_EVENT_COLUMNS = (
    ("timestamp", "string"), ("ip", "string"), ("method", "string"), ("path", "string"),
    ("query", "string"), ("headers", "map<string,string>"), ("body", "string"),
    ("received_at", "timestamp_ntz"),
)
LABEL_CORRECTION_COLUMNS = (("id", "bigint"), ("label", "string"), ("seq", "bigint"),
                            ("corrected_at", "timestamp_ntz"))
MODEL_SCORE_COLUMNS = (("id", "bigint"), ("model", "string"), ("score", "double"),
                       ("scored_at", "timestamp_ntz"))


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
}


def struct_of(columns) -> T.StructType:
    """A StructType from (name, type name) pairs; needs no running session."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def conform(df: DataFrame, columns, fill_missing: bool = False) -> DataFrame:
    """Select ``columns`` by name and cast them; optionally add absent ones as null."""
    present = set(df.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif fill_missing:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            raise ValueError(f"column {name!r} is missing from the input")
    return df.select(*out)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), PREDICTION_LOG_COLUMNS)


def read_request_export(spark: SparkSession, path: str) -> DataFrame:
    """Request exports stored as Parquet; columns bound by name, every field text."""
    return conform(spark.read.parquet(path), REQUEST_EXPORT_COLUMNS, fill_missing=True)


def read_request_export_csv(spark: SparkSession, paths, recursive: bool = True) -> DataFrame:
    """Raw request export CSV files with a header row.

    Every field is read as text (no type inference) under the names in the
    header, then bound by name to the fixed schema; quoted fields may hold
    quotes and newlines and still form one row.  Exports of the prediction
    log lack the response columns, which are added as null.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"').option("inferSchema", False)
              .option("mode", "PERMISSIVE"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return conform(reader.csv(paths), REQUEST_EXPORT_COLUMNS, fill_missing=True)


def read_request_events(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), REQUEST_EVENT_COLUMNS)


def read_label_corrections(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), LABEL_CORRECTION_COLUMNS)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), MODEL_SCORE_COLUMNS)
