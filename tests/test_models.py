"""Tests for the models and business questions, using a small set of bookings with hand-computed results."""

import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    booking,
    get_physical_plan,
    rows_of,
    table,
    measure_action,
)
from tripmart.analytics import questions
from tripmart.models import views
from tripmart.models.airport_history import add_journey_as_of, build_country_history
from tripmart.models.enriched import enrich, enrich_salted, enrich_segments
from tripmart.models.staging import stage_airports, stage_segments
from tripmart.models.summary import summarize, summarize_raw
from tripmart.operators import skew
from tripmart.operators.skew import HotKeys
from tripmart.quality import checks
from tripmart.schemas import MissingColumnsError
from tripmart.session import materialize
from tripmart.sources.tables import read_raw_tables

UNPARSEABLE_SEGMENT = {
    "ArrivalAirportCode": "JFK",
    "SegmentNumber": "x",
    "LegNumber": "1.0",
    "NumberOfPassengers": "2147483648",
}
BOOKINGS = [
    booking("B1", "LHR-MAN"),
    booking("B1", "LHR-MAN"),
    booking("B2", "LHR-JFK-LHR"),
    booking("B3", "MAN-LHR-JFK-LHR-MAN"),
    booking("B4", "ZZZ-ZZZ"),
    booking("B5", "CDG-LHR", Segment=None),
    booking("B6", "CDG-LHR", Segment="[]"),
    booking("B7", "CDG-JFK", Segment=json.dumps([UNPARSEABLE_SEGMENT])),
    booking(None, "JFK-CDG"),
]


@pytest.fixture(scope="module")
def bookings(spark):
    return table(spark, BOOKINGS, BOOKINGS_SCHEMA)


@pytest.fixture(scope="module")
def airports(spark):
    return table(spark, AIRPORTS, AIRPORTS_SCHEMA)


@pytest.fixture(scope="module")
def enriched(bookings, airports):
    return enrich(bookings, airports).cache()


def test_staging_explodes_and_casts_segments(bookings):
    segments = stage_segments(bookings).collect()
    assert Counter(row.UniqueId for row in segments) == {
        "B1": 2,
        "B2": 2,
        "B3": 4,
        "B4": 1,
        "B7": 1,
        None: 1,
    }
    assert [row[6:] for row in segments if row.UniqueId == "B7"] == [
        ("", "JFK", None, None, None)
    ]


def test_staging_ignores_extra_columns_and_reports_missing_columns(bookings, airports):
    assert (
        stage_airports(airports.selectExpr("1 AS Terminals", "*")).columns
        == airports.columns
    )
    assert (
        stage_segments(bookings.selectExpr("1 AS place", "*")).columns
        == stage_segments(bookings).columns
    )
    with pytest.raises(MissingColumnsError, match="Region"):
        stage_airports(airports.drop("Region"))
    with pytest.raises(MissingColumnsError, match="Itinerary, Segment"):
        stage_segments(bookings.drop("Segment", "Itinerary"))


def test_enriched_counts_distinct_departures_and_treats_unknown_countries_as_international(
    enriched,
):
    assert rows_of(
        enriched.select("UniqueId", "OriginCountry", "NumberOfSegments", "JourneyType")
    ) == {
        ("B1", "United Kingdom", 1, "Domestic"): 1,
        ("B2", "United Kingdom", 2, "International"): 2,
        ("B3", "United Kingdom", 3, "International"): 4,
        ("B4", None, 1, "International"): 1,
        ("B7", "France", 1, "International"): 1,
        (None, "United States", 1, "International"): 1,
    }


def test_summary_at_segment_and_booking_grain(enriched):
    common_rows = [("France", 1, 0, 1, 1.0), (None, 1, 0, 1, 1.0)]
    assert set(rows_of(summarize(enriched))) == {
        ("United Kingdom", 3, 1, 2, 17 / 7),
        ("United States", 0, 0, 0, 1.0),
        *common_rows,
    }
    assert set(rows_of(summarize(enriched, grain="booking"))) == {
        ("United Kingdom", 3, 1, 2, 2.0),
        ("United States", 0, 0, 0, None),
        *common_rows,
    }


@pytest.mark.parametrize(
    ("question", "grain", "expected"),
    [
        (
            questions.origin_country_ranking,
            "segment",
            [("United Kingdom", 7), ("France", 1), ("United States", 1), (None, 1)],
        ),
        (
            questions.origin_country_ranking,
            "booking",
            [("United Kingdom", 3), ("France", 1), (None, 1), ("United States", 0)],
        ),
        (
            questions.journey_type_split,
            "segment",
            [("Domestic", 1), ("International", 9)],
        ),
        (
            questions.journey_type_split,
            "booking",
            [("Domestic", 1), ("International", 4)],
        ),
        (questions.segment_count_distribution, "segment", [(1, 4), (2, 2), (3, 4)]),
        (questions.segment_count_distribution, "booking", [(1, 3), (2, 1), (3, 1)]),
    ],
)
def test_questions_return_sorted_results(enriched, question, grain, expected):
    assert [tuple(row) for row in question(enriched, grain).collect()] == expected


def test_enrich_deduplicates_input_rows(bookings, airports, enriched):
    assert rows_of(
        enrich(bookings.union(bookings).repartition(3), airports.union(airports))
    ) == rows_of(enriched)


def test_hot_key_path_matches_default_path(
    spark, bookings, airports, enriched, monkeypatch
):
    hashes = spark.sql(
        "SELECT xxhash64('B3'), xxhash64(string(NULL)), xxhash64('B1')"
    ).first()
    monkeypatch.setattr(HotKeys, "find", lambda *_, **__: HotKeys(tuple(hashes)))
    assert rows_of(enrich(bookings, airports)) == rows_of(enriched)
    assert rows_of(enrich_segments(stage_segments(bookings), airports)) == rows_of(
        enriched
    )
    for grain in ("segment", "booking"):
        assert rows_of(summarize_raw(bookings, airports, grain)) == rows_of(
            summarize(enriched, grain)
        )


def test_airport_shuffle_join_matches_broadcast_join(
    bookings, airports, enriched, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", 1)
    assert rows_of(enrich(bookings, airports)) == rows_of(enriched)


def test_registered_views_are_queryable_with_sql(spark, bookings, airports):
    views.register_views(views.build_all_models(bookings, airports))
    sql = "SELECT OriginCountry, COUNT(*) AS n FROM int_transactions_enriched GROUP BY OriginCountry ORDER BY n DESC"
    assert tuple(spark.sql(sql).first()) == ("United Kingdom", 7)


def test_checks_count_null_rows_and_duplicated_values(spark, bookings):
    airports = table(
        spark,
        AIRPORTS + [AIRPORTS[0], (None, "A", "B"), (None, "A", "B")],
        AIRPORTS_SCHEMA,
    )
    assert set(
        rows_of(checks.run_checks(views.build_staging_models(bookings, airports)))
    ) == {
        ("stg_transactions", "UniqueId", "not_null", 1, "fail"),
        ("stg_locations", "AirportCode", "not_null", 2, "fail"),
        ("stg_locations", "AirportCode", "unique", 1, "fail"),
    }
    assert rows_of(checks.unique_violations(airports, "AirportCode")) == {("LHR", 2): 1}


def test_summary_parses_and_shuffles_segments_once(spark, data_dir):
    plan = get_physical_plan(summarize_raw(*read_raw_tables(spark, data_dir)))
    assert (
        plan.count("Generate") == 1
        and plan.count("Exchange hashpartitioning(UniqueId") == 1
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert "Expand" not in plan and "Python" not in plan and "SortMergeJoin" not in plan


def test_hot_key_path_parses_and_shuffles_bookings_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        HotKeys,
        "find",
        lambda *_, **__: HotKeys(tuple(spark.sql("SELECT xxhash64('')").first())),
    )
    summary = summarize_raw(*read_raw_tables(spark, data_dir))
    summary.collect()
    final_plan = get_physical_plan(summary).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("Generate")
        == final_plan.count("FileScan parquet [UniqueId")
        == 1
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*UniqueId", final_plan)) == 1
    assert "bitmap_construct_agg" in final_plan


def test_hot_keys_are_detected_salted_and_counted_exactly(
    spark, airports, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 500)
    rng = random.Random(0)
    codes = [
        "LHR",
        "MAN",
        "CDG",
        "JFK",
        "AAA",
        "ZZZ",
        "AAB",
        "BAA",
        "lhr",
        "",
        "LHRX",
        "ÄAA",
    ]
    rows = [
        booking(
            [None, "hot", str(i // 7)][i % 3],
            "-".join(rng.choices(codes[i % 3 :], k=3)),
        )
        for i in range(3000)
    ]
    bookings = materialize(table(spark, rows, BOOKINGS_SCHEMA), "bookings")
    hot_keys = HotKeys.find(bookings, "UniqueId")
    rows_per_salt = (
        enrich_salted(bookings, airports, hot_keys).groupBy("UniqueId", "part").count()
    )
    assert len(hot_keys.hashes) == 2 and rows_per_salt.filter("count > 150").isEmpty()
    assert measure_action(
        spark, tmp_path, summarize_raw(bookings, airports).collect
    ).rows_read == len(rows)
    salted_summaries = {
        grain: rows_of(summarize_raw(bookings, airports, grain))
        for grain in ("segment", "booking")
    }
    monkeypatch.setattr(HotKeys, "find", lambda *_, **__: HotKeys())
    assert salted_summaries == {
        grain: rows_of(summarize(enrich(bookings, airports), grain))
        for grain in salted_summaries
    }


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, airports, tmp_path
):
    df = table(
        spark,
        [booking("copied", "LHR-MAN-LHR")] * 6000 + [booking("other")],
        BOOKINGS_SCHEMA,
    )
    summary = summarize_raw(materialize(df, "bookings"), airports)
    assert measure_action(spark, tmp_path, summary.collect).rows_shuffled < 100
    assert rows_of(summary) == {("United Kingdom", 2, 1, 1, 5 / 3): 1}


def test_not_null_check_pushes_filter_down_to_scan(spark, data_dir):
    bookings, _ = read_raw_tables(spark, data_dir)
    violations = checks.not_null_violations(stage_segments(bookings), "UniqueId")
    assert "PushedFilters: [IsNull(UniqueId)]" in get_physical_plan(violations)


def test_as_of_join_uses_countries_valid_at_booking_time(spark):
    def march_date(day):
        return datetime(2024, 3, day)

    lhr_countries_by_day = {
        2: ["A"],
        3: ["A", "A"],
        4: ["B", "C"],
        5: [],
        6: ["A"],
        7: ["A"],
    }
    lines = [
        (march_date(day), json.dumps({"AirportCode": code, "CountryName": country}))
        for day, countries in lhr_countries_by_day.items()
        for code, country in [
            ("JFK", "A"),
            *(("LHR", country) for country in countries),
        ]
    ]
    history = build_country_history(
        table(
            spark,
            [*lines, (march_date(8), "cut off")],
            "uploaded_at timestamp_ntz, line string",
        )
    )
    assert set(rows_of(history)) == {
        ("JFK", "A", march_date(2), None),
        *(
            ("LHR", "A", march_date(2), march_date(4)),
            ("LHR", "A", march_date(6), None),
        ),
        *(
            ("LHR", "B", march_date(4), march_date(5)),
            ("LHR", "C", march_date(4), march_date(5)),
        ),
    }
    schema = "OriginAirportCode string, DestinationAirportCode string, at timestamp_ntz"
    trips = table(
        spark,
        [("LHR", "JFK", march_date(day)) for day in (1, 2, 4, 5, 9)]
        + [("LHR", "JFK", None)],
        schema,
    )
    assert set(
        rows_of(
            add_journey_as_of(trips, history, "at").select(
                "at", "OriginCountry", "JourneyType"
            )
        )
    ) == {
        *(
            (booked_at, None, "International")
            for booked_at in (march_date(1), march_date(5), None)
        ),
        *((booked_at, "A", "Domestic") for booked_at in (march_date(2), march_date(9))),
        *((march_date(4), country, "International") for country in "BC"),
    }
