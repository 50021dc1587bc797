"""Tests comparing sketch estimates with exact results, and the two ML models with baselines on held-out data."""

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests import hostile_tables
from tests.support import AIRPORTS_SCHEMA, connect_duckdb, rows_of, table
from tripmart.analytics import airport_countries, estimates, forecast, queries
from tripmart.expected_sql import statement
from tripmart.models.staging import SEGMENT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.1", "hostile"])
def tables(request, spark, tmp_path_factory):
    if request.param == "hostile":
        data_dir = hostile_tables.write(tmp_path_factory.mktemp("hostile"))
    else:
        data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return str(data_dir), connect_duckdb(data_dir)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_booking_counts_from_merged_sketches(spark, tables):
    data_dir, connection = tables
    exact = connection.sql(f"""
        SELECT OriginCountry, period, count(DISTINCT UniqueId),
            count(DISTINCT UniqueId) FILTER (JourneyType = 'Domestic'),
            count(DISTINCT UniqueId) FILTER (JourneyType = 'International')
        FROM (
            SELECT *, unnest([coalesce(strftime(TransactionDateUTC, '%Y-%m'), 'unknown'), 'all']) AS period
            FROM ({statement("int_transactions_enriched")})
        )
        GROUP BY ALL
    """).fetchall()
    estimated = {
        tuple(row[:2]): row[2:]
        for row in queries.approx_mart_summary(spark, data_dir).collect()
    }
    assert set(estimated) == {row[:2] for row in exact}
    assert all(all(map(is_close, estimated[row[:2]], row[2:])) for row in exact)


def test_column_profile(spark, tables):
    data_dir, connection = tables
    segments = connection.sql(statement("stg_transactions"))
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(SEGMENT_COLUMNS)
    for name, row_count, null_count, distinct_count in profile:
        exact = segments.aggregate(
            f"count(*), count(*) - count({name}), count(DISTINCT {name})"
        ).fetchall()[0]
        assert (row_count, null_count) == exact[:2] and is_close(
            distinct_count, exact[2]
        )


def assert_frequency_estimates(reported, counts):
    total = counts.total()
    assert {value for value, count in counts.items() if count > total / 1000} <= {
        row[0] for row in reported
    }
    for value, estimate, row_count in reported:
        assert (
            row_count == total
            and counts[value] >= total / 2000
            and abs(estimate - counts[value]) <= total / 2000
        )


def test_frequent_itineraries(spark, tables):
    data_dir, connection = tables
    counts = connection.sql(
        "SELECT Itinerary, count(*) FROM bookings WHERE Itinerary IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert_frequency_estimates(
        queries.approx_frequent_itineraries(spark, data_dir).collect(),
        Counter(dict(counts)),
    )


def test_frequent_values_just_above_threshold_in_long_tail(spark):
    df = spark.range(600_000, numPartitions=7).selectExpr(
        "if(id % 2 = 0, string(id % 998), concat('t', id)) AS v"
    )
    df = df.union(spark.range(700).selectExpr("'' AS v")).union(
        spark.range(290).selectExpr("'rare' AS v")
    )
    counts = Counter(
        {str(n): len(range(n, 600_000, 998)) for n in range(0, 998, 2)}
        | {"": 700, "rare": 290}
    )
    counts.update(f"t{n}" for n in range(1, 600_000, 2))
    assert_frequency_estimates(estimates.frequent_values(df, "v").collect(), counts)


def test_frequent_values_is_empty_for_all_null_column(spark):
    assert estimates.frequent_values(
        spark.range(9).selectExpr("if(id < 0, 'x', NULL) AS v"), "v"
    ).isEmpty()


def test_delay_quantiles(spark, tables):
    data_dir, connection = tables
    delay_expr = "epoch_ms(arrived_at) - epoch_ms(TransactionDateUTC)"
    exact = connection.sql(
        f"SELECT OriginAirportCode, list_sort(list({delay_expr})) FROM ({statement('feed_lines')}) "
        "WHERE TransactionDateUTC IS NOT NULL GROUP BY 1"
    ).fetchall()
    estimated = {
        row[0]: row[1:]
        for row in queries.approx_arrival_delay_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for code, delays in exact:
        n, *quantiles, max_delay = estimated[code]
        assert (n, max_delay) == (len(delays), delays[-1])
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.005) * n), 1)
            max_rank = min(math.ceil((prob + 0.005) * n), n)
            assert delays[min_rank - 1] <= quantile <= delays[max_rank - 1]


def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(spark, tables):
    data_dir, connection = tables
    counts = {
        row[:2]: row[2]
        for row in connection.sql(statement("daily_bookings")).fetchall()
    }
    holdout_start = max(day for _, day in counts) - timedelta(27)
    rows = queries.forecast_daily_bookings(spark, data_dir).collect()
    countries = {country for country, day in counts if day < holdout_start}
    assert {row[:3] for row in rows} == {
        (country, day, counts.get((country, day), 0))
        for country in countries
        for day in (holdout_start + timedelta(n) for n in range(28))
    }
    trailing_mean = {
        country: sum(
            counts.get((country, holdout_start - timedelta(n)), 0) for n in range(1, 29)
        )
        / 28
        for country in countries
    }
    error = sum((row.forecast - row.actual) ** 2 for row in rows)
    baseline_error = sum(
        (trailing_mean[row.OriginCountry] - row.actual) ** 2 for row in rows
    )
    assert min(row.forecast for row in rows) >= 0
    assert error <= baseline_error * (
        1 if sum(row.actual for row in rows) >= 3000 else 1.1
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    def build_daily_counts(held_out_factor):
        weekly_pattern = np.array([10, 10, 10, 10, 10, 2, 2])
        series = [
            (
                date(2024, 1, 1) + timedelta(n),
                int(weekly_pattern[n % 7]) * (held_out_factor if n >= 112 else 1),
            )
            for n in range(140)
        ]
        rows = [
            (country, day, scale * count)
            for country, scale in (("A", 10), (None, 1))
            for day, count in series
        ]
        return table(
            spark,
            [*rows, ("new", series[-1][0], 5)],
            "OriginCountry string, booking_date date, transaction_count bigint",
        )

    forecast_df = forecast.forecast_held_out(build_daily_counts(1))
    errors = forecast.forecast_errors(forecast_df).first()
    assert (
        errors.country_days == 56
        and errors.squared_error < 0.01 * errors.baseline_squared_error
    )
    assert rows_of(
        forecast.forecast_held_out(build_daily_counts(9)).drop("actual")
    ) == rows_of(forecast_df.drop("actual"))


def test_oldest_training_days_affect_forecast(spark):
    def run_forecast(oldest_count):
        rows = [
            (
                "A",
                date(2022, 1, 1) + timedelta(n),
                oldest_count if n < 100 and n % 7 == 0 else 50,
            )
            for n in range(900)
        ]
        daily_df = table(
            spark,
            rows,
            "OriginCountry string, booking_date date, transaction_count bigint",
        )
        return rows_of(forecast.forecast_held_out(daily_df))

    assert run_forecast(50) != run_forecast(500)


def test_country_inference_accuracy_is_within_tolerance_of_busiest_neighbor_baseline(
    spark, tables
):
    data_dir, connection = tables
    labels = dict(
        connection.sql(
            "SELECT AirportCode, min(CountryName) FROM airports WHERE AirportCode IS NOT NULL "
            "GROUP BY 1 HAVING count(DISTINCT CountryName) = 1"
        ).fetchall()
    )
    train_labels = {
        code: country
        for code, country in labels.items()
        if not code.endswith(tuple("ABCDE"))
    }
    adjacency = defaultdict(Counter)
    for src, dst, flight_count, _ in connection.sql(
        statement("booked_routes")
    ).fetchall():
        adjacency[src][dst] += flight_count
        adjacency[dst][src] += flight_count

    rows = queries.infer_airport_country(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (code, code in labels) for code in adjacency if code not in train_labels
    }
    assert all(
        row.predicted_country in train_labels.values() and 0 <= row.confidence <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    hits = sum(row.predicted_country == labels[row.AirportCode] for row in held_out)
    busiest_neighbor = {
        code: min(
            (
                (-n, neighbor)
                for neighbor, n in adjacency[code].items()
                if neighbor in train_labels
            ),
            default=(0, None),
        )[1]
        for code in adjacency
    }
    baseline_hits = sum(
        train_labels.get(busiest_neighbor[row.AirportCode]) == labels[row.AirportCode]
        for row in held_out
    )
    assert hits >= baseline_hits - 0.05 * len(held_out)


def test_held_out_labels_do_not_leak_into_predictions(spark):
    routes_df = table(
        spark,
        [("AAA", "XXX", 5), ("AAA", "YYY", 1), ("AAA", "BBB", 90), ("BBB", "NEW", 1)],
        "src string, dst string, weight bigint",
    )

    def predict(held_out_country):
        airports = [
            ("XXX", "X", None),
            ("YYY", "Y", None),
            ("ZZZ", "Y", None),
            ("AAA", "X", None),
            ("BBB", held_out_country, None),
        ]
        return airport_countries.infer_countries(
            routes_df, table(spark, airports, AIRPORTS_SCHEMA)
        )

    predictions_df = predict("Y")
    assert set(
        rows_of(predictions_df.select("AirportCode", "held_out", "predicted_country"))
    ) == {
        ("AAA", True, "X"),
        ("BBB", True, "Y"),
        ("NEW", False, "Y"),
    }
    assert rows_of(predict("Q").drop("listed_country")) == rows_of(
        predictions_df.drop("listed_country")
    )
    assert tuple(airport_countries.held_out_accuracy(predictions_df).first()) == (
        2,
        1.0,
    )
