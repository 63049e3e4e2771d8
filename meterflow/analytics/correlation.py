"""Pairwise correlation of hourly consumption between cities.

A self-join of the hourly means would produce one row per city pair and hour. Instead, the
city-by-hour matrix is partitioned into blocks of bounded size. Each task compares two city blocks
over one time span, and the partial moments are then merged per city pair.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.windows import compute_hourly_means
from meterflow.functions.numbers import TOLERANCE
from meterflow.functions.times import HOUR, period_index
from meterflow.operators.joins import join_lookup

CITIES_PER_BLOCK = 64
HOURS_PER_BLOCK = 4_096

_SIDE_MOMENTS = ("mean", "squares", "min", "max")
_MOMENTS = "city_a string, city_b string, n_hours long, products double, " + ", ".join(
    f"{moment}_{side} double" for side in "ab" for moment in _SIDE_MOMENTS
)


def compute_city_correlations(
    readings: DataFrame, cities: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute pairwise Pearson correlations of listed cities' hourly means over shared hours."""
    block_count = max(1, math.ceil(cities.count() / CITIES_PER_BLOCK))
    hourly_means = join_lookup(
        compute_hourly_means(readings, "city"), cities.select("city"), ["city"]
    ).select(
        "city",
        period_index("hour_start", HOUR).alias("hour"),
        F.col("avg_consumption").alias("kwh"),
        F.pmod(F.hash("city"), F.lit(block_count)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))).alias("partner"),
    )
    partial_moments = (
        hourly_means.withColumns(
            {
                "first_block": F.least("block", "partner"),
                "second_block": F.greatest("block", "partner"),
                "span": F.floor(F.col("hour") / HOURS_PER_BLOCK),
            }
        )
        .groupBy("first_block", "second_block", "span")
        .applyInPandas(_compute_block_moments, _MOMENTS)
    )
    return _pool(partial_moments).where(F.col("n_hours") >= min_hours)


def _compute_block_moments(hours: pd.DataFrame) -> pd.DataFrame:
    """Compute centred moments for each city paired with the cities in its partner block.

    Only pairs with city_a < city_b are returned, which excludes duplicates and self-pairs.
    """
    matrix = hours.pivot(index="city", columns="hour", values="kwh").sort_index()
    blocks = hours.groupby("city")[["block", "partner"]].first().loc[matrix.index]
    city_names = matrix.index.to_numpy()
    values = matrix.to_numpy()
    valid_mask = ~np.isnan(values)

    results = []
    for city_idx, partner_block in enumerate(blocks["partner"]):
        overlap_mask = valid_mask & valid_mask[city_idx]
        pair_mask = (blocks["block"].to_numpy() == partner_block) & overlap_mask.any(
            axis=1
        )
        pair_mask[: city_idx + 1] = False
        overlap_mask = overlap_mask[pair_mask]
        moments = {
            "city_a": city_names[city_idx],
            "city_b": city_names[pair_mask],
            "n_hours": overlap_mask.sum(axis=1),
        }
        centred = {}
        for side, series in (("a", values[city_idx]), ("b", values[pair_mask])):
            series = np.broadcast_to(series, overlap_mask.shape)
            mean = series.mean(axis=1, where=overlap_mask)
            centred[side] = np.where(overlap_mask, series - mean[:, None], 0.0)
            moments |= {
                f"mean_{side}": mean,
                f"squares_{side}": (centred[side] ** 2).sum(axis=1),
                f"min_{side}": series.min(axis=1, where=overlap_mask, initial=np.inf),
                f"max_{side}": series.max(axis=1, where=overlap_mask, initial=-np.inf),
            }
        moments["products"] = (centred["a"] * centred["b"]).sum(axis=1)
        results.append(pd.DataFrame(moments))
    return pd.concat(results)


def _pool(partial_moments: DataFrame) -> DataFrame:
    """Compute each city pair's correlation by pooling within-span and between-span moments."""
    pair_window = Window.partitionBy("city_a", "city_b")
    hours = F.col("n_hours")

    def mean_deviation(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(mean * hours).over(pair_window) / F.sum(hours).over(
            pair_window
        )

    def pool_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col) + hours * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    def has_variance(side: str) -> Column:
        return F.max(f"max_{side}") - F.min(f"min_{side}") > TOLERANCE

    denominator = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    correlation = F.when(
        has_variance("a") & has_variance("b"),
        pool_moment("products", "a", "b") / denominator,
    )
    return (
        partial_moments.withColumns(
            {f"shift_{side}": mean_deviation(side) for side in "ab"}
        )
        .groupBy("city_a", "city_b")
        .agg(F.sum(hours).alias("n_hours"), correlation.alias("correlation"))
    )
