"""Distributed running totals and row numbers without a global funnel.

A window ordered over a whole table runs in a single task.  These helpers
split the order range into buckets, compute per-bucket totals (a table of
``groups x buckets`` rows, small by construction), turn those into bucket
offsets, and finish with windows partitioned by bucket, so every task sees
only its bucket.  Rows and offsets are joined on the key that the windows
already shuffle by, so Spark may broadcast the offsets but never has to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
HASH_BUCKET_BITS = 16  # 100 billion rows make buckets of about 1.5 million
_B = "_rank_bucket"
_BOUNDS = "_rank_bounds"


def running_totals(df: DataFrame, part_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group whose order
    value is <= this row's.  Order values must be distinct within a group
    (aggregate ties first), numeric and non-null."""
    part_cols = list(part_cols)
    if not part_cols:
        return running_totals(df.withColumn("_one_group", F.lit(0)), ["_one_group"], order_col,
                              sum_cols, buckets).drop("_one_group")
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*part_cols).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, 10000).alias(_BOUNDS))
    # One row per group with ``buckets`` doubles: bounded by the number of groups.
    with_bucket = df.join(F.broadcast(bounds), part_cols, "left")
    with_bucket = with_bucket.withColumn(
        _B, F.size(F.filter(F.col(_BOUNDS), lambda b: b < F.col(order_col).cast("double")))).drop(_BOUNDS)
    totals = with_bucket.groupBy(*part_cols, _B).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    before = Window.partitionBy(*part_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_cols, _B, *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0))
                                              .alias(f"_off_{c}") for c in sum_cols])
    inside = Window.partitionBy(*part_cols, _B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = with_bucket.withColumns({f"_loc_{c}": F.sum(c).over(inside) for c in sum_cols})
    out = local.join(offsets, part_cols + [_B], "left")
    return out.withColumns({f"cum_{c}": F.col(f"_loc_{c}") + F.col(f"_off_{c}") for c in sum_cols}) \
              .drop(_B, *[f"_loc_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def hash_row_number(df: DataFrame, part_cols: Sequence[str], hash_col: str,
                    tiebreak_cols: Sequence[str] = (), bucket_bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``row_num`` (1-based) within each group, ordered by a 64-bit hash.

    The hash is uniform, so its top bits split the order range into equal
    buckets with no sampling pass.
    """
    part_cols = list(part_cols)
    if not part_cols:
        return hash_row_number(df.withColumn("_one_group", F.lit(0)), ["_one_group"], hash_col,
                               tiebreak_cols, bucket_bits).drop("_one_group")
    order = [F.col(hash_col)] + [F.col(c) for c in tiebreak_cols]
    with_bucket = df.withColumn(_B, F.shiftright(F.col(hash_col), 64 - bucket_bits))
    totals = with_bucket.groupBy(*part_cols, _B).agg(F.count(F.lit(1)).alias("_bt"))
    before = Window.partitionBy(*part_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_cols, _B, F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*part_cols, _B).orderBy(*order)
    local = with_bucket.withColumn("_loc", F.row_number().over(inside))
    out = local.join(offsets, part_cols + [_B], "left")
    return out.withColumn("row_num", (F.col("_loc") + F.col("_off")).cast("long")).drop(_B, "_loc", "_off")
