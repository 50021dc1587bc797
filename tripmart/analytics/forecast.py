"""Four-week forecast of daily bookings per origin country, backtested on the last four weeks.

The model multiplies a per-country level by a daily factor. Most countries have too few bookings to estimate
seasonality, so the day-of-week and annual factors are pooled across all countries. Each estimate is shrunk towards
a simple default in proportion to its sampling noise, which limits overfitting on sparse data.
All training days are used, with exponentially decaying weights and a half-life of one year.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripmart.session import checkpoint

HORIZON_DAYS = 28
# Exactly 52 weeks, so weekdays align from year to year.
SEASONAL_PERIOD_DAYS = 364

_FORECAST_SCHEMA = "OriginCountry string, booking_date date, actual bigint, forecast double, baseline double"


def forecast_held_out(daily_df: DataFrame) -> DataFrame:
    """Return each country's ``actual``, ``forecast`` and ``baseline`` counts for the last 28 days of ``daily_df``.

    The model is fitted on earlier days only. The baseline is the country's mean over the preceding 28 days.
    """
    daily_df = checkpoint(daily_df)
    last_day: date | None = daily_df.agg(F.max("booking_date")).first()[0]
    if last_day is None:
        return daily_df.sparkSession.createDataFrame([], _FORECAST_SCHEMA)
    holdout_start = last_day - timedelta(HORIZON_DAYS - 1)
    counts_by_age_df = daily_df.selectExpr(
        "OriginCountry",
        "transaction_count AS n",
        f"datediff(DATE '{holdout_start}', booking_date) AS age",
    )
    totals = _daily_totals(counts_by_age_df)
    recent_share = totals[-HORIZON_DAYS:].sum() / (
        totals @ _training_weights(len(totals)) or 1
    )
    factor_literals = ", ".join(f"{factor}D" for factor in day_factors(totals))

    country_stats_df = (
        counts_by_age_df.groupBy("OriginCountry")
        .agg(
            expr(f"sum(if(age BETWEEN 1 AND {HORIZON_DAYS}, n, 0)) AS recent"),
            expr(
                f"sum(if(age > 0, n * pow(0.5D, age / {SEASONAL_PERIOD_DAYS}), 0)) * {recent_share}D AS expected"
            ),
            expr(
                "map_from_entries(collect_list(if(age <= 0, (-age, n), NULL))) AS held_out"
            ),
            expr("bool_or(age > 0) AS has_history"),
        )
        .filter("has_history")
    )
    # Shrink the recent count towards the country's historical share, so only deviations beyond noise move the level.
    recent_weight_expr = "greatest(0, 1 - 4 * coalesce(try_divide(greatest(expected, 1), pow(recent - expected, 2)), 1))"
    levels_df = country_stats_df.selectExpr(
        "*",
        f"(expected + {recent_weight_expr} * (recent - expected)) / {HORIZON_DAYS} AS level",
    )
    return levels_df.selectExpr(
        "*", f"posexplode(array({factor_literals})) AS (day, factor)"
    ).selectExpr(
        "OriginCountry",
        f"date_add(DATE '{holdout_start}', day) AS booking_date",
        "coalesce(try_element_at(held_out, day), 0) AS actual",
        "level * factor AS forecast",
        f"recent / {HORIZON_DAYS} AS baseline",
    )


def _training_weights(num_days: int) -> np.ndarray:
    """Return exponential decay weights for the last ``num_days`` training days, oldest first."""
    return 0.5 ** (np.arange(num_days, 0, -1) / SEASONAL_PERIOD_DAYS)


def _daily_totals(counts_by_age_df: DataFrame) -> np.ndarray:
    """Return total bookings per training day, oldest first, left-padded with zeros to a whole number of years."""
    counts = dict(counts_by_age_df.filter("age > 0").groupBy("age").sum("n").collect())
    totals = np.zeros(
        (max(counts, default=0) // SEASONAL_PERIOD_DAYS + 1) * SEASONAL_PERIOD_DAYS
    )
    totals[[-age for age in counts]] = list(counts.values())
    return totals


def day_factors(totals: np.ndarray) -> np.ndarray:
    """Return the expected volume of each of the next 28 days, relative to the mean of the last 28 in ``totals``."""
    weeks = totals.reshape(-1, 7)
    weights = _training_weights(len(totals))[::7]
    valid_mask = (weeks.sum(axis=1) > 0) & (weights > 0)
    if not valid_mask.any():
        return np.ones(HORIZON_DAYS)
    weeks = weeks[valid_mask]
    norm_weights = weights[valid_mask] / weights[valid_mask].sum()
    # Normalize each week by its mean so that a single outlier day cannot dominate the day-of-week profile.
    weekly_profiles = weeks / weeks.mean(axis=1, keepdims=True)
    mean_profile = norm_weights @ weekly_profiles
    noise = (norm_weights @ (weekly_profiles - mean_profile) ** 2).mean() * (
        norm_weights @ norm_weights
    ) + 1 / weeks.sum()
    return np.tile(_shrink(mean_profile, noise), HORIZON_DAYS // 7) * _seasonal_factor(
        totals
    )


def _seasonal_factor(totals: np.ndarray) -> float:
    """Estimate the volume ratio of the next four weeks to the previous four from the same period in prior years."""
    total_before = total_after = 0.0
    for year_index, day in enumerate(
        range(
            len(totals) - SEASONAL_PERIOD_DAYS,
            np.flatnonzero(totals)[0] + HORIZON_DAYS,
            -SEASONAL_PERIOD_DAYS,
        )
    ):
        windows = totals[day - HORIZON_DAYS : day + HORIZON_DAYS].reshape(
            2, HORIZON_DAYS
        )
        before, after = (
            np.minimum(windows, 3 * np.median(windows) + 3).sum(axis=1)
            * 0.5**year_index
        )
        total_before = total_before + before
        total_after = total_after + after
    if not (total_before >= 1 and total_after >= 1):
        return 1.0
    return float(
        _shrink(
            np.clip([total_after / total_before], 0.5, 2),
            noise=1 / total_before + 1 / total_after,
        )[0]
    )


def _shrink(factors: np.ndarray, noise: float) -> np.ndarray:
    """Shrink factors towards 1 by the fraction of their mean squared deviation explained by the variance ``noise``."""
    mean_sq_deviation = np.mean((factors - 1) ** 2)
    return (
        1 + (factors - 1) * (1 - noise / mean_sq_deviation)
        if mean_sq_deviation > noise
        else np.ones_like(factors)
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and the baseline over the holdout period."""
    return forecast_df.selectExpr(
        "count(*) AS country_days",
        "sum(actual) AS bookings",
        "sum(pow(forecast - actual, 2)) AS squared_error",
        "sum(pow(baseline - actual, 2)) AS baseline_squared_error",
    )
