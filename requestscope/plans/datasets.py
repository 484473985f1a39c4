"""Dataset builders: training features, exports, daily refresh, labelled sets.

These compose the sources, features and keyed aggregates into the tables
that training and reporting read.  Writes go to folders given by the caller;
reruns replace exactly what they produced (dynamic partition overwrite) or
add only rows that are not yet stored.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requestscope.functions import features as FT
from requestscope.functions import text as T
from requestscope.functions.timeparse import ntz_literal, parse_client_time
from requestscope.operators.ranking import hash_row_number
from requestscope.operators.reputation import (attach_hourly_frequency, attach_ip_reputation, ip_hourly_counts,
                                               ip_reputation)
from requestscope.operators.traffic import endpoint_features, endpoint_signature_flags
from requestscope.session import list_dir, path_exists, write_marker
from requestscope.sources.cleaning import coerce_timestamps, drop_duplicate_requests, require_and_fill
from requestscope.sources.day_tables import read_days, replace_days, stored_days

TRAINING_COLUMNS = ("id",) + FT.CANDIDATE_FEATURES + ("label",)
ATTACK_TYPES = ("command_injection", "mixed_attack", "other_attack", "path_traversal",
                "script_injection", "sql_injection")
WAF_DATASET_COLUMNS = ("ip", "method", "endpoint", "status", "endpoint_length", "param_count", "has_query",
                       "attack", "has_sql", "has_script", "has_path_traversal")
WAF_KEY = ("ip", "method", "endpoint", "param_count", "has_query")
DEFAULT_SEED = 42


def rule_attack_type_col(path="path", query="query", body="body"):
    """Signature-rule attack type of a request from its path, query and body."""
    text = F.lower(F.concat(T.null_as_empty(F.col(path)), T.null_as_empty(F.col(query)),
                            T.null_as_empty(F.col(body))))
    families = [("sql_injection", T.SQL_INJECTION_WORDS), ("script_injection", T.SCRIPT_INJECTION_WORDS),
                ("path_traversal", T.PATH_TRAVERSAL_WORDS), ("command_injection", T.COMMAND_INJECTION_WORDS)]
    hits = [F.when(T.any_word(text, words), 1).otherwise(0) for _, words in families]
    n_hits = hits[0] + hits[1] + hits[2] + hits[3]
    single = F.when(hits[0] == 1, families[0][0]).when(hits[1] == 1, families[1][0]) \
        .when(hits[2] == 1, families[2][0]).otherwise(families[3][0])
    return F.when(n_hits == 0, "other_attack").when(n_hits >= 2, "mixed_attack").otherwise(single)


def rule_attack_type(clean: DataFrame) -> DataFrame:
    """(id, attack_type) for cleaned rows whose label, lower-cased, is 'attack'."""
    return clean.where(F.lower(F.col("label")) == "attack").select(
        "id", rule_attack_type_col().alias("attack_type"))


def featurize(clean: DataFrame, group_cols: Sequence[str] = (), extra_cols: Sequence[str] = ()) -> DataFrame:
    """The 23 unscaled features and the 0/1 label of cleaned request rows.

    IP statistics count the rows of each ``group_cols`` group (for example a
    day); with no group they count all rows.  ``timestamp`` must be parsed.
    """
    group_cols = list(group_cols)
    rows = FT.request_features(clean, "batch", ts_col="timestamp")
    spread = ["id", "timestamp", "path", "query"]
    if group_cols:
        # Group-scoped statistics: key the profile by group and ip.
        rows = rows.withColumn("_gip", F.when(F.col("ip").isNotNull(),
                                              F.to_json(F.struct(*group_cols, F.col("ip")))))
        base = rows.withColumnRenamed("ip", "_raw_ip").withColumnRenamed("_gip", "ip")
        hourly = ip_hourly_counts(base)
        rows = attach_ip_reputation(base, ip_reputation(base), spread)
        rows = attach_hourly_frequency(rows, spread, counts=hourly)
        rows = rows.drop("ip").withColumnRenamed("_raw_ip", "ip")
    else:
        hourly = ip_hourly_counts(rows)
        rows = attach_ip_reputation(rows, ip_reputation(rows), spread)
        rows = attach_hourly_frequency(rows, spread, counts=hourly)
    rows = rows.withColumn("label", FT.label_encoded(F.col("label")))
    out_cols = [*group_cols, "id"] + [F.col(c) for c in FT.CANDIDATE_FEATURES] + ["label", *extra_cols]
    return rows.select(*out_cols)


def build_training_features(clean: DataFrame) -> DataFrame:
    return featurize(clean)


def append_distinct(new: DataFrame, path: str) -> DataFrame:
    """Add to the table at ``path`` the rows of ``new`` it does not hold yet.

    Exact repeats (nulls equal to nulls) are never stored twice, so running
    the same append again leaves the table unchanged.  Only new rows are
    written; stored files are never rewritten.
    """
    spark = new.sparkSession
    fresh = new.dropDuplicates()
    if path_exists(spark, path) and any(not n.startswith(("_", ".")) for n in list_dir(spark, path)):
        stored = spark.read.schema(new.schema).parquet(path)
        cond = [fresh[c].eqNullSafe(stored[c]) for c in new.columns]
        fresh = fresh.join(stored, cond, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def as_day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def export_labeled_requests(log: DataFrame, end_day, days_back: int = 1) -> DataFrame:
    """Reviewed rows whose parsed client-time day is in [end - (days_back - 1), end]."""
    if days_back < 1:
        raise ValueError("days_back must be >= 1")
    end = as_day(end_day)
    start = end - dt.timedelta(days=days_back - 1)
    ts = parse_client_time(F.col("timestamp"))
    rows = log.where(F.col("label").isNotNull()).withColumns({"_ts": ts, "day": F.to_date(ts)})
    return rows.where(F.col("day").between(F.lit(start), F.lit(end)))


def day_range(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    return [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]


def write_day_partitions(df: DataFrame, path: str, days: Sequence[dt.date], sort_cols=("_ts", "id")) -> None:
    """Replace the given days of the day table at ``path``; a day without rows ends up without any."""
    replace_days(df, path, days, sort_cols=[c for c in sort_cols if c in df.columns])


def load_day_export(spark: SparkSession, path: str, schema: StructType, day: dt.date | None = None) -> DataFrame:
    """The stored export of one day, by default the latest that has one.  A day without export gives no rows and a warning."""
    known = stored_days(spark, path)
    if day is not None and day not in known:
        warnings.warn(f"no export is stored for {day}", stacklevel=2)
    return read_days(spark, path, schema, [day] if day is not None else [max(known)] if known else [])


def clean_prediction_rows(rows: DataFrame) -> DataFrame:
    """Cleaning steps 2-5 on exported prediction-log rows (no missing-token step)."""
    deduped = drop_duplicate_requests(rows)
    filled = require_and_fill(deduped)
    return filled.withColumn("timestamp", parse_client_time(F.col("timestamp"))) \
        .where(F.col("timestamp").isNotNull())


def daily_feature_rows(log: DataFrame, first_day, last_day) -> DataFrame:
    """Feature rows of every day in [first_day, last_day], IP statistics per day."""
    exported = export_labeled_requests(log, last_day, (last_day - first_day).days + 1)
    rows = exported.drop("_ts")
    clean = clean_prediction_rows(rows.drop("day")).withColumn("day", F.to_date("timestamp"))
    return featurize(clean, group_cols=["day"])


def unfinished_run(spark, runs: str, name: str) -> tuple[str, set[str]]:
    """Folder and completed days of the run to go on with, which is a new one unless the last was stopped.

    Runs of one name are numbered; a run that came to its end has an ``end`` marker.
    """
    known = [int(n.removeprefix(f"{name}_")) for n in list_dir(spark, runs) if n.startswith(f"{name}_")]
    last = max(known, default=0)
    marks = set(list_dir(spark, f"{runs}/{name}_{last}"))
    if not last or "end" in marks:
        return f"{runs}/{name}_{last + 1}", set()
    return f"{runs}/{name}_{last}", marks


def daily_feature_refresh(log: DataFrame, first_day: dt.date, last_day: dt.date, path: str,
                          chunk_days: int | None = None) -> DataFrame:
    """Catch-up job: store day partitions from ``first_day`` to ``last_day``.

    A run replaces the partitions of all its days, so labels given since the
    last run arrive.  With ``chunk_days``, a long span is stored in steps, each
    of which reads the log once; after a stop, the next run of the same span
    goes on at the first unfinished day.
    """
    spark = log.sparkSession
    run, done = unfinished_run(spark, f"{path}/_runs", f"{first_day.isoformat()}_{last_day.isoformat()}")
    days = day_range(first_day, last_day)
    left = [d for d in days if d.isoformat() not in done]
    step = chunk_days or len(days)
    for chunk in (left[i:i + step] for i in range(0, len(left), step)):
        rows = daily_feature_rows(log, chunk[0], chunk[-1])
        write_day_partitions(rows, f"{path}/data", days=chunk, sort_cols=("id",))
        for d in chunk:
            write_marker(spark, f"{run}/{d.isoformat()}")
    write_marker(spark, f"{run}/end")
    schema = daily_feature_rows(log, first_day, last_day).schema
    return read_days(spark, f"{path}/data", schema, days).select("day", *TRAINING_COLUMNS)


def stand_in_verdicts(exports: DataFrame) -> DataFrame:
    """Verdict records built from request exports: the label text is the verdict."""
    return exports.select(
        F.col("id").alias("source_id"), "timestamp", "ip", "method", "path", "query", "body", "headers",
        F.col("label").alias("prediction"))


def record_predictions(records: DataFrame, existing_log: DataFrame, log_path: str, quarantine_path: str,
                       now: dt.datetime | None = None) -> DataFrame:
    """Validate verdict records, append accepted ones with new ids, quarantine the rest.

    New ids start above the largest id of the log and of the target, so they never collide.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    valid_pred = F.col("prediction").isin("Normal", "Attack")
    ok = F.col("timestamp").isNotNull() & F.coalesce(valid_pred, F.lit(False))
    reason = F.when(F.col("timestamp").isNull(), "null timestamp").otherwise("invalid prediction")
    taken = [existing_log.select("id")]
    if path_exists(records.sparkSession, log_path):
        taken.append(records.sparkSession.read.parquet(log_path).select("id"))
    max_id = max(ids.agg(F.max("id")).first()[0] or 0 for ids in taken)
    accepted = records.where(ok).select(
        (F.lit(max_id + 1) + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "source_id", "timestamp", "ip", "method", "path", "query", "body", "headers", "prediction",
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("attack_type"),
        F.lit(None).cast("double").alias("attack_confidence"),
        ntz_literal(now).alias("created_at"))
    dated = accepted.withColumn("day", F.to_date("created_at"))
    dated.write.mode("append").partitionBy("day").parquet(log_path)
    rejected = records.where(~ok).withColumn("reason", reason)
    rejected.write.mode("append").parquet(quarantine_path)
    return accepted.sparkSession.read.schema(dated.schema).parquet(log_path).drop("day")


def access_dataset_rows(parsed_access: DataFrame) -> DataFrame:
    rows = parsed_access.select("ip", "method", "endpoint", "status", F.lit(0).alias("attack"))
    return endpoint_signature_flags(endpoint_features(rows))


def waf_dataset_rows(parsed_waf: DataFrame) -> DataFrame:
    rows = parsed_waf.select("ip", "method", "endpoint", "status", "attack")
    return endpoint_signature_flags(endpoint_features(rows))


def build_waf_labeled_dataset(parsed_access: DataFrame, parsed_waf: DataFrame) -> DataFrame:
    """Firewall attacks plus the access-log requests whose key the firewall never saw."""
    access = access_dataset_rows(parsed_access)
    waf = waf_dataset_rows(parsed_waf)
    keys = waf.select(*WAF_KEY).dropDuplicates()
    cond = [access[k].eqNullSafe(keys[k]) for k in WAF_KEY]
    unseen = access.join(keys, cond, "left_anti")
    return unseen.select(*WAF_DATASET_COLUMNS).unionByName(waf.select(*WAF_DATASET_COLUMNS))


def seeded_shuffle(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows with a 1-based position from a seeded hash of their content."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
    ranked = hash_row_number(keyed, [], "_h", tiebreak_cols=list(df.columns))
    return ranked.withColumnRenamed("row_num", "position").drop("_h")


def stratified_assign(df: DataFrame, label_col: str = "label", seed: int = DEFAULT_SEED,
                      test_share: float = 0.2, folds: int = 5) -> DataFrame:
    """Seeded stratified split and fold assignment.

    Rows are ranked inside their class by a seeded hash of their content; the
    first ``round(test_share * class size)`` are the test rows and the fold is
    the rank modulo ``folds`` (fold sizes within a class differ by at most one).
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
    ranked = hash_row_number(keyed, [label_col], "_h", tiebreak_cols=list(df.columns))
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_class_n"))
    # One row per class: tiny.
    ranked = ranked.join(F.broadcast(sizes), label_col, "left")
    n_test = F.floor(F.col("_class_n") * test_share + 0.5)
    return ranked.withColumns({
        "split": F.when(F.col("row_num") <= n_test, "test").otherwise("train"),
        "fold": F.pmod(F.col("row_num") - 1, F.lit(folds)).cast("int"),
    }).drop("_h", "_class_n", "row_num")


def model_rows(clean: DataFrame) -> DataFrame:
    """Feature rows of all cleaned requests, and what choosing training rows takes: ``labelled`` and ``rule_type``."""
    marked = clean.withColumns({"labelled": F.col("label").isNotNull(), "rule_type": rule_attack_type_col()})
    return featurize(marked, extra_cols=["labelled", "rule_type"])


def attack_rows(rows: DataFrame) -> DataFrame:
    """The attacks among ``model_rows``, with their 20 deployed features and signature-rule type."""
    return rows.where(F.col("label") == 1).select("id", *FT.DEPLOYED_FEATURES, F.col("rule_type").alias("attack_type"))


def attack_training_rows(clean: DataFrame) -> DataFrame:
    """Attack rows with their 20 deployed features and signature-rule type."""
    return attack_rows(model_rows(clean))
