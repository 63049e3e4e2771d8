"""Detect faulty meter days, either supervised by operator verdicts or unsupervised."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import DAY, seconds_between
from meterflow.models.day_features import (
    DAY_KEY,
    apply_baselines,
    extract_baselines,
    compute_day_features,
)
from meterflow.operators.joins import join_lookup
from meterflow.operators.ordered import chunk_by_quantile, with_running_aggregate
from meterflow.session import materialize_to_parquet, materialize

# Default feature values for a day with no readings.
SILENT_DAY_FEATURES = {
    "repeats": 0.0,
    "level_change": 0.0,
    "jitter_change": 0.0,
    "missing": 1.0,
    "implausible": 0.0,
}

# Lower bound on a feature's spread, since some features are exactly 0 on nearly all days.
_MIN_SPREAD = 0.1

# In a normal distribution these quantiles lie one standard deviation apart.
_PEER_QUANTILES = [0.16, 0.5, 0.84]

# A delay from event time to arrival outside this range indicates an incorrect meter clock.
_VALID_DELAY_RANGE_SECONDS = (-DAY, 30 * DAY)


def train_fault_model(
    features: DataFrame, verdicts: DataFrame, model_path: str
) -> None:
    """Fit a logistic regression on the non-null verdicts, equally weighted, and save it.

    Per-meter baselines are saved with the model so that a later day can be scored on its own.
    """
    labelled = _with_features(
        verdicts.filter(F.col("faulty").isNotNull()), features
    ).select(F.col("faulty").cast("double").alias("label"), "features")
    # Add one neutral example per class as a prior, so every day scores 0.5 if there are no labels.
    prior = (
        features.sparkSession.range(2, numPartitions=1)
        .withColumns({name: F.lit(0.0) for name in SILENT_DAY_FEATURES})
        .select(
            F.col("id").cast("double").alias("label"),
            _build_feature_vector().alias("features"),
        )
    )
    training_data = materialize(labelled.unionByName(prior))
    LogisticRegression(regParam=0.01, tol=1e-8).fit(training_data).save(
        f"{model_path}/classifier"
    )
    extract_baselines(features).write.parquet(f"{model_path}/baselines")


def score_faults(
    features: DataFrame, meter_days: DataFrame, model_path: str
) -> DataFrame:
    """Add a saved model's ``score`` and ``predicted`` columns to rows keyed by meter and date."""
    spark = meter_days.sparkSession
    model = (
        LogisticRegressionModel.read().session(spark).load(f"{model_path}/classifier")
    )
    adjusted_features = apply_baselines(
        features, spark.read.parquet(f"{model_path}/baselines")
    )
    return (
        model.transform(_with_features(meter_days, adjusted_features))
        .select(*meter_days.columns, vector_to_array("probability")[1].alias("score"))
        .withColumn("predicted", F.col("score") >= 0.5)
    )


def classify_faulty_days(
    readings: DataFrame, verdicts: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train on verdicts before ``cutoff_date`` and score the days with a verdict on or after it."""
    features = materialize_to_parquet(compute_day_features(readings))
    is_training = F.col("reading_date") < cutoff_date
    train_fault_model(features, verdicts.filter(is_training), model_path)
    return score_faults(features, verdicts.filter(~is_training), model_path)


def score_unusual_days(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Rank all meter days by anomaly score relative to their peer group.

    Peer groups are defined by premises type and weekday/weekend. The score is the Euclidean
    distance from the group's feature medians, measured in robust standard deviations. ``reason``
    is the feature with the largest deviation. Tied scores share a rank.

    Each registered meter has a row for every date from the first reading of any meter to the last,
    flagged ``silent`` if it has no readings. Readings from a reset or badly skewed clock are
    dropped. Silent days are excluded from peer statistics, which default to 0 if all are silent.
    """
    peer_keys = ["premises", "weekend"]
    meter_days = materialize_to_parquet(
        _build_all_day_features(readings, meters)
        .join(meters.select("meter_id", "premises"), "meter_id", "left")
        .withColumn("weekend", F.weekday("reading_date") >= 5)
    )

    def peer_quantiles(name: str) -> Column:
        quantiles = F.percentile_approx(
            F.when(~F.col("silent"), F.col(name)), _PEER_QUANTILES
        )
        return F.coalesce(quantiles, F.lit([0.0] * len(_PEER_QUANTILES))).alias(
            f"usual_{name}"
        )

    peer_stats = meter_days.groupBy(*peer_keys).agg(
        *map(peer_quantiles, SILENT_DAY_FEATURES)
    )

    def abs_z_score(name: str) -> Column:
        low, median, high = (F.col(f"usual_{name}")[index] for index in range(3))
        return F.abs(F.col(name) - median) / F.greatest(
            (high - low) / 2, F.lit(_MIN_SPREAD)
        )

    score = F.round(
        F.sqrt(sum(abs_z_score(name) ** 2 for name in SILENT_DAY_FEATURES)), 4
    )
    deviations = (
        F.struct(abs_z_score(name), F.lit(name).alias("name"))
        for name in SILENT_DAY_FEATURES
    )
    reason = F.greatest(*deviations)["name"].alias("reason")
    scored = join_lookup(meter_days, materialize(peer_stats), peer_keys).select(
        *DAY_KEY,
        "premises",
        "silent",
        score.alias("score"),
        reason,
        *SILENT_DAY_FEATURES,
    )
    return join_lookup(scored, _rank_scores(scored), ["score"])


def _build_all_day_features(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Build features for all observed meter days and for registered meters' ``silent`` days."""
    delay = seconds_between("event_time", "received_at")
    features = compute_day_features(
        readings.filter(delay.between(*_VALID_DELAY_RANGE_SECONDS))
    )
    observed = materialize_to_parquet(
        features.select(*DAY_KEY, *SILENT_DAY_FEATURES, F.lit(False).alias("silent"))
    )
    date_range = observed.agg(F.min("reading_date"), F.max("reading_date")).first()
    dates = F.sequence(*(F.lit(day).cast("date") for day in date_range))
    expected = meters.select("meter_id", F.explode(dates).alias("reading_date"))
    return observed.join(expected, DAY_KEY, "full").fillna(
        {**SILENT_DAY_FEATURES, "silent": True}
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Return the rank of each distinct score: one plus the number of days with a higher score."""
    score_counts = materialize(scored.groupBy("score").count())
    cumulative_counts = with_running_aggregate(
        chunk_by_quantile(score_counts, -F.col("score")),
        keys=[],
        order=[F.desc("score")],
        aggregate=F.sum,
        values={"n_higher": F.col("count")},
        include_current=False,
    )
    return materialize(
        cumulative_counts.select("score", (F.zeroifnull("n_higher") + 1).alias("rank"))
    )


def _with_features(meter_days: DataFrame, features: DataFrame) -> DataFrame:
    matched = features.join(
        meter_days.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi"
    )
    joined = join_lookup(
        meter_days,
        materialize_to_parquet(matched.select(*DAY_KEY, *SILENT_DAY_FEATURES)),
        DAY_KEY,
        "left",
    )
    return joined.fillna(SILENT_DAY_FEATURES).withColumn(
        "features", _build_feature_vector()
    )


def _build_feature_vector() -> Column:
    """Build the model's feature vector.

    Increases and decreases get separate hinge features, since either can indicate a fault.
    Weekends can halve a business's consumption, so any drop beyond that gets its own feature.
    """
    level = F.col("level_change")
    jitter = F.col("jitter_change")
    hinge_inputs = (level, -level, -level - math.log(2), jitter, -jitter)
    hinge_features = [F.greatest(value, F.lit(0.0)) for value in hinge_inputs]
    return array_to_vector(
        F.array("repeats", "missing", "implausible", *hinge_features)
    )
