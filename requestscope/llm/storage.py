"""Tables that an operator writes once and reads again.

A stored table cuts the lineage, survives the loss of an executor, and has a
known size, so Spark decides by that size whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from requestscope.session import new_work_dir, read_table


BATCH_ROWS = 1000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, f"llm/{purpose}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same table, whose rows go to Python a thousand at a time: each holds a whole text."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def documents(spark, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
