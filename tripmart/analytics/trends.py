"""Booking trends over time. Windows run on daily or monthly aggregates, so the date range bounds partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.time_text import truncate_to_month
from tripmart.models.enriched import CountryLookup
from tripmart.models.staging import stage_booking_headers

TRAILING_DAYS = 28
ALERT_MIN_BOOKINGS = 10
ALERT_FACTOR = 2


def monthly_journey_trend(bookings_df: DataFrame) -> DataFrame:
    """Count bookings per origin country, journey type and month, with month-over-month growth and a running total."""
    window_spec = "PARTITION BY OriginCountry, JourneyType ORDER BY booking_month"
    is_consecutive = (
        f"lag(booking_month) OVER ({window_spec}) = add_months(booking_month, -1)"
    )
    counts = (
        bookings_df.filter("TransactionDateUTC IS NOT NULL")
        .groupBy(
            "OriginCountry",
            "JourneyType",
            expr(f"{truncate_to_month('TransactionDateUTC')} AS booking_month"),
        )
        .agg(expr("count(DISTINCT UniqueId) AS transaction_count"))
    )
    previous_count = f"if({is_consecutive}, lag(transaction_count) OVER ({window_spec}), 0) AS previous_count"
    return counts.selectExpr("*", previous_count).selectExpr(
        "*",
        "try_divide(transaction_count, previous_count) - 1 AS growth",
        f"sum(transaction_count) OVER ({window_spec}) AS running_count",
    )


def daily_bookings(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count distinct booking IDs per origin country and day as ``transaction_count``, omitting days with none."""
    valid_df = stage_booking_headers(bookings).filter(
        "UniqueId IS NOT NULL AND TransactionDateUTC IS NOT NULL"
    )
    return (
        CountryLookup(airports)
        .add_origin(valid_df)
        .groupBy("OriginCountry", expr("date(TransactionDateUTC) AS booking_date"))
        .agg(expr("count(DISTINCT UniqueId) AS transaction_count"))
    )


def volume_alerts(daily_df: DataFrame) -> DataFrame:
    """Flag days in :func:`daily_bookings` whose count is over twice, or under half, the trailing four-week mean."""
    window_spec = "PARTITION BY OriginCountry ORDER BY unix_date(booking_date)"
    trailing_sum = f"sum(transaction_count) OVER ({window_spec} RANGE BETWEEN {TRAILING_DAYS} PRECEDING AND 1 PRECEDING)"
    is_spike = f"transaction_count >= {ALERT_MIN_BOOKINGS} AND transaction_count > {ALERT_FACTOR} * trailing_mean"
    is_drop = f"trailing_mean >= {ALERT_MIN_BOOKINGS} AND {ALERT_FACTOR} * transaction_count < trailing_mean"
    alert = f"""CASE
        WHEN datediff(booking_date, first_date) < {TRAILING_DAYS} THEN 'none'
        WHEN {is_spike} THEN 'spike'
        WHEN {is_drop} THEN 'drop'
        ELSE 'none'
    END"""
    with_history = daily_df.selectExpr(
        "*",
        f"coalesce({trailing_sum}, 0) / {TRAILING_DAYS} AS trailing_mean",
        f"min(booking_date) OVER ({window_spec}) AS first_date",
    )
    return with_history.selectExpr(
        *daily_df.columns, "trailing_mean", f"{alert} AS alert"
    )
