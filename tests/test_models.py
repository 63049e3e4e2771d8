"""Tests that models are accurate on held-out days and that those days do not leak into training."""

from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.functions.times import utc_midnight, utc_date
from meterflow.models import faults, forecast, load_shapes
from meterflow.models.day_features import DAY_KEY, compute_day_features
from meterflow.session import materialize
from meterflow.sources.readings import read_readings
from meterflow.sources.tables import read_table
from tests.builders import time_at, make_reading, readings, table, as_utc
from tests.comparison import assert_rows_equal, to_sorted_rows


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Load the sample tables used to train the models."""
    data_dir = str(data_root / "sf0.01")
    return SimpleNamespace(
        readings=read_readings(spark, data_dir),
        cities=read_table(spark, data_dir, "cities"),
        meters=read_table(spark, data_dir, "meters"),
        verdicts=read_table(spark, data_dir, "meter_reviews"),
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positive = scores[labels.eq(True)].to_numpy()
    negative = scores[labels.eq(False)].to_numpy()
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def mae_ratio_to_baseline(forecasts: pd.DataFrame) -> float:
    """Return the forecast's mean absolute error divided by that of the historical mean baseline."""
    errors = (
        forecasts[["predicted_kwh", "baseline_kwh"]]
        .sub(forecasts.actual_kwh, axis=0)
        .abs()
    )
    return errors.predicted_kwh.mean() / errors.baseline_kwh.mean()


def test_city_forecasts_outperform_baseline(sample):
    result = forecast.forecast_cities(
        sample.readings, sample.cities, utc_midnight(date(2025, 3, 15))
    )
    assert mae_ratio_to_baseline(result.toPandas()) <= 0.85


def test_meter_forecasts_outperform_baseline_without_data_leakage(sample):
    start = utc_midnight(date(2025, 3, 14))
    result = forecast.forecast_meters(sample.readings, start)
    eval_pdf = result.toPandas().dropna()
    assert mae_ratio_to_baseline(eval_pdf) <= 0.7
    assert 0.8 <= (eval_pdf.actual_kwh <= eval_pdf.upper_kwh).mean() <= 0.97

    history_only_result = forecast.forecast_meters(
        sample.readings.where(F.col("event_time") < start), start
    )
    assert_rows_equal(
        history_only_result.drop("actual_kwh"),
        to_sorted_rows(result.drop("actual_kwh")),
    )


def test_forecasts_meters_with_one_old_reading_or_only_zeros(spark):
    rows = [
        make_reading(time_at(days=-9_000), 2.0, meter=1),
        make_reading(time_at(0), 0.0, meter=2),
    ]
    result = forecast.forecast_meters(readings(spark, rows), as_utc(time_at(days=5)))
    assert_rows_equal(
        result.select("meter_id", "predicted_kwh"), [(1, 2.0), (2, 0.0)] * 24
    )


def test_four_saved_centroids_explain_most_load_shape_variance(spark, sample, folder):
    assignments_df = load_shapes.cluster_load_shapes(sample.readings, folder)
    meters_pdf = assignments_df.join(
        load_shapes.compute_load_shapes(sample.readings), "meter_id"
    ).toPandas()
    shapes = np.stack(meters_pdf["shape"])
    centroids = np.stack(
        spark.read.parquet(folder).orderBy("cluster_id").toPandas().centre
    )

    assert centroids.shape == (4, 24)
    nearest_cluster = np.linalg.norm(shapes[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == meters_pdf.cluster_id).mean() >= 0.98
    assert (meters_pdf.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_fault_model_generalises_and_can_be_reloaded(spark, sample, folder):
    labels_df = sample.verdicts
    holdout_start = date(2025, 3, 12)
    result = faults.classify_faulty_days(
        sample.readings, labels_df, holdout_start, f"{folder}/model"
    )
    scored_pdf = result.toPandas()
    assert area_under_curve(scored_pdf.score, scored_pdf.faulty) >= 0.75

    is_training_day = F.col("reading_date") < holdout_start
    flipped_labels_df = labels_df.withColumn(
        "faulty", F.col("faulty") == is_training_day
    )
    flipped_result = faults.classify_faulty_days(
        sample.readings, flipped_labels_df, holdout_start, f"{folder}/other"
    )
    assert_rows_equal(
        flipped_result.select("review_id", "score"),
        to_sorted_rows(result.select("review_id", "score")),
    )

    stuck_rows = [
        make_reading(time_at(days=30, hours=hour), 2.0, meter=1) for hour in range(24)
    ]
    healthy_rows = [
        make_reading(time_at(days=30, hours=hour), 2.0 + hour / 10, meter=2)
        for hour in range(24)
    ]
    features_df = compute_day_features(readings(spark, stuck_rows + healthy_rows))
    predictions_df = faults.score_faults(
        features_df, features_df.select(*DAY_KEY), f"{folder}/model"
    )
    assert_rows_equal(
        predictions_df.select("meter_id", "predicted"), [(1, True), (2, False)]
    )


def test_anomaly_scores_predict_operator_fault_labels(sample):
    ranked_df = faults.score_unusual_days(sample.readings, sample.meters)
    eval_pdf = ranked_df.join(sample.verdicts, DAY_KEY).toPandas()
    assert area_under_curve(eval_pdf.score, eval_pdf.faulty) >= 0.8


def test_new_day_is_scored_in_isolation_against_saved_baselines(sample, folder):
    day = date(2025, 3, 14)
    train_df = sample.readings.where(F.col("event_time") < utc_midnight(day))
    train_labels_df = sample.verdicts.where(F.col("reading_date") < day)
    faults.train_fault_model(
        materialize(compute_day_features(train_df)), train_labels_df, folder
    )

    def score_days(readings_df, days_df):
        return faults.score_faults(
            compute_day_features(readings_df), days_df, folder
        ).toPandas()

    holdout_df = sample.readings.where(utc_date("event_time") == day)
    holdout_labels_df = sample.verdicts.where(F.col("reading_date") == day)
    scored_pdf = score_days(holdout_df, holdout_labels_df)
    assert area_under_curve(scored_pdf.score, scored_pdf.faulty) >= 0.75

    has_lowest_score = F.col("meter_id") == int(
        scored_pdf.meter_id[scored_pdf.score.idxmin()]
    )
    underreported_df = holdout_df.withColumn(
        "consumption_kwh", F.col("consumption_kwh") * 0.15
    )
    assert (
        scored_pdf.score.min()
        < 0.5
        <= score_days(
            underreported_df, holdout_labels_df.where(has_lowest_score)
        ).score.min()
    )


def test_ranking_includes_days_without_readings_and_excludes_clock_reset_dates(spark):
    rows = [
        make_reading(time_at(days=d, hours=h), 2 + h / 10)
        for d in (0, 2)
        for h in range(24)
    ]
    rows.append(make_reading(datetime(2000, 1, 1), 2.0, received=time_at(0)))
    meters_df = table(
        spark, "meters", [(meter, "Daule", "home", 0.0, 1.0, 60) for meter in (1, 2)]
    )
    ranked_df = faults.score_unusual_days(readings(spark, rows), meters_df)
    missing_days = [(1, 4), (2, 3), (2, 4), (2, 5)]
    assert_rows_equal(
        ranked_df.select("meter_id", F.day("reading_date"), "silent", "rank"),
        [
            (1, 3, False, 5),
            (1, 5, False, 5),
            *((*day, True, 1) for day in missing_days),
        ],
    )
