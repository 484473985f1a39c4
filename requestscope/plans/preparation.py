"""Feature preparation: loading, sanitising, z-scoring and ANOVA selection.

Statistics are one aggregate over the table (or per class for ANOVA); the
few numbers that come back (features x classes) are all the Spark driver sees.
Scaling is expressed as a ``SQLTransformer`` so it is saved inside the
model pipeline and applied identically at scoring time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from requestscope.functions.features import CANDIDATE_FEATURES, DEPLOYED_FEATURES

DEFAULT_K = 20


def load_training_dataset(stored: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES) -> DataFrame:
    """id, the known features present (as double, nulls as 0.0) and an int label."""
    if "label" in stored.columns:
        label = F.col("label")
    elif "label_encoded" in stored.columns:
        label = F.col("label_encoded")
    else:
        raise ValueError("the feature table has neither 'label' nor 'label_encoded'")
    present = [f for f in features if f in stored.columns]
    id_col = [F.col("id").cast("bigint")] if "id" in stored.columns else []
    return stored.select(*id_col, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in present],
                         label.cast("int").alias("label"))


def sanitize_features(df: DataFrame, required: Sequence[str] = DEPLOYED_FEATURES,
                      keep: Sequence[str] = ("id",)) -> DataFrame:
    """Require every model feature; null, NaN and +-inf become 0.0; fix the order."""
    missing = [f for f in required if f not in df.columns]
    if missing:
        raise ValueError(f"missing required features: {', '.join(missing)}")

    def clean(c):
        x = F.col(c).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        return F.when(bad, F.lit(0.0)).otherwise(x).alias(c)

    return df.select(*[k for k in keep if k in df.columns], *[clean(f) for f in required])


def fit_standardizer(df: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (nulls as 0)."""
    aggs = []
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return {f: (float(row[f"m_{f}"] or 0.0), float(row[f"s_{f}"] or 0.0)) for f in features}


def standardize_expr(stats: dict[str, tuple[float, float]], suffix: str = "") -> dict:
    out = {}
    for f, (mean, std) in stats.items():
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        out[f + suffix] = (x - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
    return out


def standardize_features(df: DataFrame, stats: dict[str, tuple[float, float]] | None = None,
                         features: Sequence[str] = CANDIDATE_FEATURES) -> DataFrame:
    """Z-score the features with population statistics (fitted unless given)."""
    stats = stats or fit_standardizer(df, features)
    return df.withColumns(standardize_expr(stats))


def scaling_stage(stats: dict[str, tuple[float, float]], suffix: str = "__z") -> SQLTransformer:
    """A pipeline stage that adds ``<feature>__z`` columns with fixed statistics."""
    parts = []
    for f, (mean, std) in stats.items():
        if std > 0:
            parts.append(f"(coalesce(CAST(`{f}` AS DOUBLE), 0D) - ({mean!r}D)) / ({std!r}D) AS `{f}{suffix}`")
        else:
            parts.append(f"0D AS `{f}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def class_moments(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> list[Row]:
    """Per class ``n`` and each feature's mean ``m<i>`` and population variance ``v<i>`` (nulls as 0)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    return df.groupBy(*by).agg(*aggs).collect()


def merged_moments(parts: Sequence[Row], features: Sequence[str]) -> dict[str, float]:
    """The moments of a class from those of its parts."""
    n = sum(p["n"] for p in parts)
    out = {"n": n}
    for i in range(len(features)):
        mean = sum(p["n"] * p[f"m{i}"] for p in parts) / n
        out[f"m{i}"] = mean
        out[f"v{i}"] = sum(p["n"] * (p[f"v{i}"] + (p[f"m{i}"] - mean) ** 2) for p in parts) / n
    return out


def anova_f_scores(df: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES,
                   label_col: str = "label") -> list[tuple[str, int, float | None]]:
    """One-way ANOVA F of each feature against the label (nulls as 0)."""
    return f_scores(class_moments(df, features, [label_col]), features)


def f_scores(groups: Sequence, features: Sequence[str]) -> list[tuple[str, int, float | None]]:
    """ANOVA F of each feature from the moments of the classes.

    Returns (feature, 1-based position, F); F is +inf when only the
    between-group sum is positive and None when it is undefined.
    """
    G = len(groups)
    N = sum(g["n"] for g in groups)
    out = []
    for i, f in enumerate(features):
        if G < 2 or N <= G:
            out.append((f, i + 1, None))
            continue
        grand = sum(g["n"] * g[f"m{i}"] for g in groups) / N
        ssb = sum(g["n"] * (g[f"m{i}"] - grand) ** 2 for g in groups)
        ssw = sum(g["n"] * (g[f"v{i}"] or 0.0) for g in groups)
        tol = 1e-12 * max(1.0, abs(grand)) ** 2 * N
        if ssw <= tol:
            out.append((f, i + 1, math.inf if ssb > tol else None))
        else:
            out.append((f, i + 1, (ssb / (G - 1)) / (ssw / (N - G))))
    return out


def rank_f_scores(scores, k: int = DEFAULT_K):
    """(feature, position, F, rank, selected): largest F first, undefined last, ties by position."""
    def key(item):
        f, pos, score = item
        return (1, 0.0, pos) if score is None else (0, -score, pos)
    ordered = sorted(scores, key=key)
    keep = min(k, len(scores))
    ranks = {f: r + 1 for r, (f, _, _) in enumerate(ordered)}
    return [(f, pos, score, ranks[f], ranks[f] <= keep) for f, pos, score in scores]


def select_k_best(df: DataFrame, k: int = DEFAULT_K, features: Sequence[str] = CANDIDATE_FEATURES,
                  label_col: str = "label") -> DataFrame:
    rows = rank_f_scores(anova_f_scores(df, features, label_col), k)
    return df.sparkSession.createDataFrame(
        rows, "feature string, position int, f_score double, rank int, selected boolean")


def selected_features(df: DataFrame, k: int = DEFAULT_K, features: Sequence[str] = CANDIDATE_FEATURES,
                      label_col: str = "label") -> list[str]:
    return best_features(anova_f_scores(df, features, label_col), k)


def best_features(scores, k: int = DEFAULT_K) -> list[str]:
    return [f for f, _, _, _, selected in rank_f_scores(scores, k) if selected]


def selected_outside(df: DataFrame, holdouts: int, k: int = DEFAULT_K, features: Sequence[str] = CANDIDATE_FEATURES) -> list[list[str]]:
    """For each hold-out the features selected on the rows outside it, from one pass over the rows.

    Bit n of the column ``holdouts`` is set where hold-out n contains the row.
    """
    parts = class_moments(df, features, ["holdouts", "label"])
    chosen = []
    for n in range(holdouts):
        classes = defaultdict(list)
        for part in parts:
            if not part["holdouts"] >> n & 1:
                classes[part["label"]].append(part)
        chosen.append(best_features(f_scores([merged_moments(c, features) for c in classes.values()], features), k))
    return chosen


def encode_attack_types(types: DataFrame, col: str = "attack_type") -> DataFrame:
    """Class names to indices 0..K-1 in ascending code-point order."""
    model = StringIndexer(inputCol=col, outputCol="index", stringOrderType="alphabetAsc").fit(types)
    labels = list(model.labels)
    return types.sparkSession.createDataFrame([(name, i) for i, name in enumerate(labels)],
                                              f"{col} string, index int")
