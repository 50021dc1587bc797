"""Source changes carried through to the stored models. All bookings and airports are made up for the tests."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    airport_feed_table,
    booking,
    feed_rows,
    feed_table,
    record,
    rows_of,
    stop_before_publishing,
    table,
    measure_action,
)
from tripmart.models.enriched import enrich
from tripmart.models.summary import summarize
from tripmart.models.views import ENRICHED_TABLE, SUMMARY_TABLE
from tripmart.plans.load_sources import RAW_AIRPORTS_TABLE, RAW_BOOKINGS_TABLE
from tripmart.plans.propagation import propagate_changes
from tripmart.plans.upsert import UNMERGED_LINES_TABLE
from tripmart.storage import layout


def april_at(day, hour=0):
    return datetime(2024, 4, day, hour)


@pytest.fixture
def airports(spark):
    return table(spark, AIRPORTS, AIRPORTS_SCHEMA)


def test_models_match_full_rebuild_and_change_log_replay_after_interruption(
    spark, warehouse, airports, monkeypatch
):
    def propagate_and_verify(lines):
        change_log = propagate_changes(
            warehouse, history, airports, feed_table(spark, lines), uploads
        )
        rebuilt = enrich(
            warehouse.read(RAW_BOOKINGS_TABLE), warehouse.read(RAW_AIRPORTS_TABLE)
        )
        replayed = rows_of(enrich(history, airports))
        for change in change_log.collect():
            replayed[change[2:]] += 1 if change.change_type == "added" else -1
        assert replayed == rows_of(warehouse.read(ENRICHED_TABLE)) == rows_of(rebuilt)
        assert rows_of(warehouse.read(SUMMARY_TABLE)) == rows_of(summarize(rebuilt))
        return rows_of(
            change_log.selectExpr(
                "day(change_day)", "change_type", "UniqueId", "Itinerary", "JourneyType"
            )
        )

    history_rows = [
        booking("a", "CDG-JFK"),
        booking("b"),
        booking("c"),
        booking(None, "LHR-MAN"),
        booking(None),
    ]
    history = table(spark, history_rows, BOOKINGS_SCHEMA)
    lines = feed_rows(
        "1.json",
        april_at(1),
        [record("a", "JFK-CDG"), record("a", "MAN-LHR"), record("c"), "oops"],
    )
    lines += feed_rows(
        "2.json", april_at(2), [record("b", Segment=[]), record(None, "CDG-JFK")]
    )
    updated_airports = [AIRPORTS[0], ("MAN", "Mercia", "Europe"), *AIRPORTS[2:]]
    uploads = airport_feed_table(
        spark,
        {
            april_at(2, 1): AIRPORTS[:1],
            april_at(2, 2): updated_airports,
            april_at(3): ["cut off"],
        },
    )
    with stop_before_publishing(monkeypatch, after=2):
        propagate_and_verify(lines)
    expected = Counter(
        [
            *[
                (1, "removed", "a", "CDG-JFK", "International"),
                (1, "added", "a", "MAN-LHR", "Domestic"),
            ],
            *[
                (2, "removed", "a", "MAN-LHR", "Domestic"),
                (2, "added", "a", "MAN-LHR", "International"),
            ],
            *[
                (2, "removed", None, "LHR-MAN", "Domestic"),
                (2, "added", None, "LHR-MAN", "International"),
            ],
            (2, "removed", "b", "LHR-JFK", "International"),
        ]
    )
    assert propagate_and_verify(lines) == expected
    assert {row.OriginCountry for row in warehouse.read(SUMMARY_TABLE).collect()} == {
        "United Kingdom",
        "Mercia",
    }

    late_lines = feed_rows(
        "1.json", april_at(1), [record("b", "CDG-JFK"), record("d")], first_line=9
    )
    assert propagate_and_verify(lines + late_lines) == expected + Counter(
        [(1, "added", "d", "LHR-JFK", "International")]
    )
    assert rows_of(warehouse.read(UNMERGED_LINES_TABLE).select("reason")) == {
        ("bad_line",): 1,
        ("no_id",): 1,
    }


def test_day_without_airport_upload_reads_only_affected_buckets(
    spark, warehouse, airports, tmp_path, monkeypatch
):
    def propagate(lines):
        return propagate_changes(
            warehouse,
            history,
            airports,
            feed_table(spark, lines),
            airport_feed_table(spark, {}),
        )

    monkeypatch.setattr(layout, "MIN_BUCKETS", 32)
    history = table(spark, [booking(str(i)) for i in range(3200)], BOOKINGS_SCHEMA)
    change_logs = []
    propagate([])
    lines = feed_rows("1.json", april_at(1), [record("7", "CDG-JFK")])
    metrics = measure_action(
        spark, tmp_path, lambda: change_logs.append(propagate(lines))
    )
    assert metrics.rows_read < 800 and metrics.rows_moved < 400
    assert set(rows_of(change_logs[0].select("change_day", "UniqueId"))) == {
        (date(2024, 4, 1), "7")
    }
    version_before = warehouse.current(ENRICHED_TABLE)
    assert (
        propagate(lines).count() == 2
        and warehouse.current(ENRICHED_TABLE) == version_before
    )


def test_initial_load_and_airport_update_do_not_shuffle_enriched_rows(
    spark, warehouse, airports, tmp_path
):
    def propagate(uploads):
        feeds = feed_table(spark, []), airport_feed_table(spark, uploads)
        return propagate_changes(warehouse, history, airports, *feeds)

    history = table(
        spark,
        [booking(str(i), "MAN-LHR-JFK-CDG-MAN") for i in range(1000)],
        BOOKINGS_SCHEMA,
    )
    assert (
        measure_action(spark, tmp_path, lambda: propagate({})).rows_shuffled
        < 1.3 * 1000
    )
    airport_uploads = {
        april_at(1): [AIRPORTS[0], ("MAN", "Mercia", "Europe"), *AIRPORTS[2:]]
    }
    assert (
        measure_action(
            spark, tmp_path, lambda: propagate(airport_uploads)
        ).rows_shuffled
        < 4 * 1000
    )
    changes = rows_of(propagate(airport_uploads).select("change_type", "OriginCountry"))
    assert changes == {("removed", "United Kingdom"): 4000, ("added", "Mercia"): 4000}
