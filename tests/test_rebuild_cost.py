"""Tests for the scan and shuffle cost of a full rebuild and the business questions, including with skewed ids."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    SOLD_AT,
    booking,
    get_physical_plan,
    rows_of,
    table,
    measure_action,
)
from tripmart.analytics import questions
from tripmart.models.enriched import (
    distinct_segments,
    enrich,
    find_hot_ids,
    segments_with_countries,
)
from tripmart.models.staging import stage_segments
from tripmart.models.summary import country_totals, summarize
from tripmart.models.views import ENRICHED_TABLE, SUMMARY_TABLE
from tripmart.operators import skew
from tripmart.plans.refresh import build_models, draft_enriched
from tripmart.session import materialize
from tripmart.storage.bucketed import aggregate_by_key

AIRPORT_CODES = ["LHR", "MAN", "CDG", "JFK", "AAA", "ZZZ", "lhr", ""]
NUM_BOOKINGS = 3000


def materialize_bookings(spark, make_id):
    rng = random.Random(0)
    rows = [
        booking(
            make_id(i),
            "-".join(rng.choices(AIRPORT_CODES[i % 3 :], k=rng.randint(2, 5))),
            TransactionDateUTC=SOLD_AT + timedelta(minutes=i),
        )
        for i in range(NUM_BOOKINGS - 100)
    ]
    return materialize(table(spark, rows + rows[:100], BOOKINGS_SCHEMA), "bookings")


@pytest.fixture(autouse=True)
def small_hot_keys(monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 500)


@pytest.fixture(scope="module")
def airports(spark):
    return table(spark, AIRPORTS, AIRPORTS_SCHEMA)


@pytest.fixture(scope="module")
def skewed(spark):
    return materialize_bookings(spark, lambda i: [None, "hot", str(i // 7)][i % 3])


def test_rebuild_shuffles_each_booking_once_and_publishes_bucketed_table(
    spark, warehouse, airports, tmp_path
):
    bookings = materialize_bookings(spark, str)
    metrics = measure_action(
        spark, tmp_path, lambda: build_models(warehouse, bookings, airports)
    )
    assert NUM_BOOKINGS <= metrics.rows_shuffled < 1.1 * NUM_BOOKINGS
    version = warehouse.current(ENRICHED_TABLE)
    expected = enrich(bookings, airports)
    assert len(warehouse.read(version).inputFiles()) == version.layout.count
    assert rows_of(warehouse.read(version)) == rows_of(expected)
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == rows_of(summarize(expected))
    single_booking_df = spark.sql(
        f"SELECT * FROM {warehouse.catalog_name(ENRICHED_TABLE)} WHERE UniqueId = '7'"
    )
    assert rows_of(single_booking_df) == rows_of(expected.filter("UniqueId = '7'"))
    assert (
        f"SelectedBucketsCount: 1 out of {version.layout.count}"
        in get_physical_plan(single_booking_df.groupBy("UniqueId").count())
    )


def test_rebuild_distributes_hot_key_across_overflow_buckets(
    spark, warehouse, airports
):
    bookings = materialize_bookings(spark, lambda i: "" if i % 2 else str(i))
    assert build_models(warehouse, bookings, airports).published
    version = warehouse.current(ENRICHED_TABLE)
    expected = enrich(bookings, airports)
    assert set(version.layout.overflow) < set(version.buckets)
    assert rows_of(warehouse.read(version)) == rows_of(expected)
    assert rows_of(warehouse.read(SUMMARY_TABLE)) == rows_of(summarize(expected))


def test_rebuild_without_bookings_publishes_empty_models(spark, warehouse, airports):
    assert build_models(
        warehouse, table(spark, [], BOOKINGS_SCHEMA), airports
    ).published
    assert all(
        spark.table(warehouse.catalog_name(name)).isEmpty()
        for name in (ENRICHED_TABLE, SUMMARY_TABLE)
    )


def test_aggregating_draft_does_not_expose_it_to_readers(spark, warehouse, airports):
    build_models(warehouse, table(spark, [booking("old")], BOOKINGS_SCHEMA), airports)
    draft = draft_enriched(
        warehouse, table(spark, [booking("new")], BOOKINGS_SCHEMA), airports
    )
    assert aggregate_by_key(warehouse, draft, country_totals).first().bookings == 1
    assert rows_of(
        spark.table(warehouse.catalog_name(ENRICHED_TABLE)).select("UniqueId")
    ) == {("old",): 1}


@pytest.mark.parametrize(
    "question",
    [
        lambda *raw_tables: questions.origin_country_ranking(
            segments_with_countries(*raw_tables)
        ),
        questions.segment_count_distribution_raw,
        questions.all_per_booking,
    ],
)
def test_questions_scan_skewed_bookings_once(
    spark, skewed, airports, tmp_path, question
):
    assert len(find_hot_ids(skewed).hashes) == 2
    metrics = measure_action(spark, tmp_path, question(skewed, airports).collect)
    assert (
        metrics.rows_read == NUM_BOOKINGS and metrics.rows_shuffled < 1.2 * NUM_BOOKINGS
    )


@pytest.mark.parametrize("copies", [0, 6000])
def test_results_with_hot_keys_match_reference_counts(spark, skewed, airports, copies):
    duplicates_df = table(
        spark, [booking("copied", "LHR-MAN-LHR")] * copies, BOOKINGS_SCHEMA
    )
    bookings = materialize(skewed.union(duplicates_df), "bookings")
    assert find_hot_ids(bookings) and find_hot_ids(bookings).has_hot_copies == bool(
        copies
    )
    segments = set(stage_segments(bookings).collect())
    departures_by_id = defaultdict(set)
    ids_by_group = defaultdict(set)
    for row in segments:
        departures_by_id[row.UniqueId].add(row.DepartureAirportCode)
    country_by_code = {code: country for code, country, _ in AIRPORTS}
    for row in segments:
        origin = country_by_code.get(row.OriginAirportCode)
        destination = country_by_code.get(row.DestinationAirportCode)
        ids_by_group["origin_country", origin].add(row.UniqueId)
        ids_by_group[
            "journey_type",
            "Domestic" if origin and origin == destination else "International",
        ].add(row.UniqueId)
        ids_by_group["num_segments", str(len(departures_by_id[row.UniqueId]))].add(
            row.UniqueId
        )
    expected_distribution = Counter(
        len(departures_by_id[row.UniqueId]) for row in segments
    )

    assert rows_of(distinct_segments(bookings)) == Counter(map(tuple, segments))
    assert questions.segment_count_distribution_raw(
        bookings, airports
    ).collect() == sorted(expected_distribution.items())
    assert rows_of(questions.all_per_booking(bookings, airports)) == {
        (*group, len(booking_ids - {None})): 1
        for group, booking_ids in ids_by_group.items()
    }
