"""Skew-safe lookup joins.

A lookup join attaches one row of a keyed table (a per-IP profile, a
per-IP-hour count) to every request.  Web traffic is skewed: one scanner can
send a third of all requests, so a plain shuffle join would put a third of
the rows into one task.  ``salted_lookup_join`` finds the hot keys from the
table's own row counts (a key is hot when it carries more than
``hot_share`` of all rows, so there are at most ``1 / hot_share`` of them, a
proven bound), spreads the rows of hot keys over ``salt_buckets`` salts and
replicates only the hot table rows to match.  Cold keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 64
HOT_SHARE = 0.001
_SALT = "_lookup_salt"
_HOT = "_lookup_hot"


def salted_lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], weight_col: str,
                       spread_cols: Sequence[str], salt_buckets: int = SALT_BUCKETS,
                       hot_share: float = HOT_SHARE) -> DataFrame:
    """Left join ``rows`` to ``table`` (unique on ``keys``), splitting hot keys.

    ``weight_col`` is the number of ``rows`` each table key stands for (for a
    profile computed from the same rows, its request count).  ``spread_cols``
    are row columns hashed to pick a salt for rows of hot keys.
    """
    keys = list(keys)
    # The table is an aggregate, far smaller than the rows: keep it so the
    # size check below and the join do not both recompute it.
    table = table.persist()
    total = table.agg(F.sum(weight_col)).first()[0] or 0
    threshold = max(total * hot_share, 1)
    hot_keys = table.where(F.col(weight_col) > threshold).select(*keys).withColumn(_HOT, F.lit(True))
    # Hot keys number at most 1 / hot_share: safe to broadcast.
    marked = rows.join(F.broadcast(hot_keys), keys, "left")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(salt_buckets))
    marked = marked.withColumn(_SALT, F.when(F.col(_HOT), spread).otherwise(F.lit(0)).cast("int")).drop(_HOT)
    hot_rows = (table.join(F.broadcast(hot_keys), keys, "inner").drop(_HOT)
                .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    cold_rows = (table.join(F.broadcast(hot_keys), keys, "left_anti").withColumn(_SALT, F.lit(0)))
    salted_table = hot_rows.unionByName(cold_rows)
    return marked.join(salted_table, keys + [_SALT], "left").drop(_SALT)
