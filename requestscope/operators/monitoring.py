"""Monitoring of the detector: against the firewall, over time, and by its reviewers.

Traffic is skewed: one scanner may send a third of it, and within seconds.
These operators therefore never bring one client's requests together.  They
first add them up in time slices, inside which the question at hand has one
answer, and then compare slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestscope.functions.timeparse import wall_micros
from requestscope.operators.corrections import VALID_LABELS, apply_label_corrections
from requestscope.operators.profiling import exact_quantiles
from requestscope.operators.ranking import running_totals

MATCH_SECONDS = 60
QUIET_MINUTES = 30
ATTACK_SCORE = 0.5
REQUEST = ("method", "path", "query", "body")


def request_endpoint(path: Column, query: Column) -> Column:
    """Path and query as one line of a log shows them."""
    return F.concat(path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def firewall_matches(records: DataFrame, log: DataFrame, within_seconds: int = MATCH_SECONDS) -> DataFrame:
    """The audit records with ``seen`` and ``detected``: whether the log holds the request, and as an attack.

    ``records`` has unique_id, ip, method, endpoint and time.  A logged request
    is the same if client, method and endpoint are equal and at most
    ``within_seconds`` lie between the two times.

    Requests are added up in time slices as wide as that.  All requests in the
    record's own slice are near enough.  In the slice before, it is enough to
    look at the latest, and in the one after, at the earliest.
    """
    width = within_seconds * 1_000_000
    keys = ["ip", "method", "endpoint"]
    attack = F.col("prediction") == "Attack"
    at = F.col("at")
    slices = (log.select("ip", "method", F.replace(request_endpoint(F.col("path"), F.col("query")), F.lit(" "), F.lit("%20")).alias("endpoint"),
                         "prediction", wall_micros(F.col("created_at")).alias("at"))
              .groupBy(*keys, F.floor(at / (width + 1)).alias("slice"))
              .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                   F.min(F.when(attack, at)).alias("first_attack"), F.max(F.when(attack, at)).alias("last_attack")))
    timed = records.withColumn("at", wall_micros(F.col("time")))
    own = F.floor(at / (width + 1))
    asked = timed.select("unique_id", "ip", "method", F.replace("endpoint", F.lit(" "), F.lit("%20")).alias("endpoint"), "at",
                         F.explode(F.array(own - 1, own, own + 1)).alias("slice"))

    def near(first: str, last: str) -> Column:
        return F.bool_or((F.col(first) <= at + width) & (F.col(last) >= at - width))

    # Both sides spread over requests and slices; adaptive execution splits what remains uneven.
    found = asked.join(slices, [*keys, "slice"]).groupBy("unique_id").agg(
        near("first", "last").alias("seen"), near("first_attack", "last_attack").alias("detected"))
    return records.join(found, "unique_id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(False)) for c in ("seen", "detected")})


def detector_gap(matched: DataFrame) -> DataFrame:
    """Per firewall rule: records, those the detector saw, recognised and missed."""
    counts = matched.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("seen").alias("seen"), F.count_if("detected").alias("detected"))
    missed = F.col("seen") - F.col("detected")
    return counts.withColumns({"missed": missed, "miss_rate": F.when(F.col("seen") > 0, missed / F.col("seen"))})


def campaign_paths(log: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Predicted attacks by client, campaign (``started_at``), time slice, path and type, with their number and span.

    A slice is as long as the quiet gap that ends a campaign, so none ends
    inside a slice; only slices, of which a client has few, are put in order.
    """
    width = quiet_minutes * 60_000_000
    attacks = log.where((F.col("prediction") == "Attack") & (F.col("ip") != ""))
    cells = attacks.groupBy("ip", F.floor(wall_micros(F.col("created_at")) / width).alias("slice"), "path", "attack_type").agg(
        F.count(F.lit(1)).alias("attacks"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    slices = cells.groupBy("ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("ip").orderBy("slice")
    quiet = wall_micros(F.col("first")) - wall_micros(F.lag("last").over(order))
    starts = slices.withColumn("start", F.when(quiet.isNull() | (quiet > width), F.col("first")))
    named = starts.select("ip", "slice", F.last("start", ignorenulls=True).over(order).alias("started_at"))
    return cells.join(named, ["ip", "slice"])


def attack_campaigns(cells: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per campaign, from ``campaign_paths`` and the attacks of each campaign and path."""
    keys = ["ip", "started_at"]
    span = (wall_micros(F.col("ended_at")) - wall_micros(F.col("started_at"))) / 1_000_000
    whole = cells.groupBy(*keys).agg(F.max("last").alias("ended_at"), F.sum("attacks").alias("attacks"),
                                     F.array_sort(F.collect_set("attack_type")).alias("attack_types"))
    top = paths.groupBy(*keys).agg(F.count("path").alias("distinct_paths"), F.min_by(
        "path", F.when(F.col("path").isNotNull(), F.struct(-F.col("attacks"), "path"))).alias("top_path"))
    return whole.join(top, keys).select(*keys, "ended_at", span.alias("span_seconds"), "attacks", "attack_types", "distinct_paths", "top_path")


def _value_counts(rows: DataFrame, features: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """How often each feature has each value; nulls are left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    return (rows.select(*groups, pairs.alias("x")).select(*groups, "x.*").where(F.col("value").isNotNull())
            .groupBy(*groups, "feature", "value").agg(F.count(F.lit(1)).alias("n")))


def feature_drift(baseline: DataFrame, live: DataFrame, features: Sequence[str], group: str = "day") -> DataFrame:
    """Per group of live rows and feature: means, and the largest distance between the two distributions.

    Between two live values the live share stands still while the baseline's
    only rises, so the distance is largest right at a live value or right
    before it.  It is thus enough to know the baseline at live values.
    """
    old, new = _value_counts(baseline, features), _value_counts(live, features, [group])
    size = F.sum("n").alias("size")
    mean = (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    old_total, new_total = old.groupBy("feature").agg(size, mean), new.groupBy(group, "feature").agg(size, mean)
    values = old.unionByName(new.select("feature", "value", F.lit(0).cast("bigint").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    at = running_totals(values, ["feature"], "value", ["n"]).select("feature", "value", F.col("n").alias("old_n"), F.col("cum_n").alias("old_cum"))
    both = (running_totals(new, [group, "feature"], "value", ["n"]).join(at, ["feature", "value"])
            .join(old_total.select("feature", F.col("size").alias("old_size"), F.col("mean").alias("baseline_mean")), "feature")
            .join(new_total.select(group, "feature", F.col("size").alias("new_size"), F.col("mean").alias("live_mean")), [group, "feature"]))

    def distance(old_count: Column, new_count: Column) -> Column:
        return F.abs(old_count / F.col("old_size") - new_count / F.col("new_size"))

    apart = F.greatest(distance(F.col("old_cum"), F.col("cum_n")), distance(F.col("old_cum") - F.col("old_n"), F.col("cum_n") - F.col("n")))
    return both.groupBy(group, "feature").agg(F.first("new_size").alias("requests"), F.first("baseline_mean").alias("baseline_mean"),
                                              F.first("live_mean").alias("live_mean"), F.max(apart).alias("drift"))


def label_latency(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per day and attack type: predictions, those corrected and those that wait, and the time to the first correction."""
    valid = corrections.where(F.col("label").isin(*VALID_LABELS)).select("id", "corrected_at")
    # A busy request has many corrections and one prediction; either side of this join may be split.
    first = (valid.join(log.select("id", "created_at"), "id").where(F.col("corrected_at") >= F.col("created_at"))
             .groupBy("id").agg(F.min("corrected_at").alias("first")))
    group = F.struct(F.to_date("created_at").alias("day"), "attack_type")
    seconds = (wall_micros(F.col("first")) - wall_micros(F.col("created_at"))) / 1_000_000
    rows = apply_label_corrections(log.select("id", "label", "created_at", "attack_type"), corrections).join(first, "id", "left").select(
        group.alias("of"), F.to_json(group).alias("key"), F.col("label").isNull().alias("waits"), seconds.alias("seconds"))
    counts = rows.groupBy("key").agg(
        F.first("of").alias("of"), F.count(F.lit(1)).alias("predictions"), F.count("seconds").alias("corrected"),
        F.count_if("waits").alias("awaiting_review"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))
    medians = exact_quantiles(rows, ["key"], "seconds", [0.5]).select("key", F.col("value").alias("median_seconds"))
    return counts.join(medians, "key", "left").select("of.*", "predictions", "corrected", "awaiting_review", "median_seconds",
                                                      "mean_seconds", "max_seconds")


def review_queue(log: DataFrame, corrections: DataFrame, scores: DataFrame) -> DataFrame:
    """Unlabelled requests on which the detectors' latest scores disagree, equal requests as one row."""
    latest = scores.groupBy("id", "model").agg(F.max(F.struct("scored_at", "score")).alias("last")).select("id", F.col("last.score").alias("score"))
    disputed = (latest.where(F.col("score").isNotNull() & ~F.isnan("score")).groupBy("id")
                .agg(F.min("score").alias("low"), F.max("score").alias("high"))
                .where((F.col("low") < ATTACK_SCORE) & (F.col("high") >= ATTACK_SCORE)))
    waiting = apply_label_corrections(log.select("id", *REQUEST, "label"), corrections).where(F.col("label").isNull())
    return waiting.join(disputed, "id").groupBy(*REQUEST).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("waiting"), F.max(F.col("high") - F.col("low")).alias("score_gap")).select(
        "first_id", *REQUEST, "waiting", "score_gap").orderBy(F.col("waiting").desc(), F.col("score_gap").desc(), "first_id")
