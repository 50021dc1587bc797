"""Tests for analytics and audits on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    SOLD_AT,
    booking,
    feed_rows,
    feed_table,
    flights,
    record,
    table,
)
from tripmart.analytics import markets, network, trends
from tripmart.models.enriched import enrich
from tripmart.quality import airports as airport_audits
from tripmart.quality import bookings as audits
from tripmart.quality import exports, feed
from tripmart.sources import json_lines

UK, US = "United Kingdom", "United States"
JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)


def party(unique_id, itinerary, passengers, **overrides):
    return booking(
        unique_id,
        itinerary,
        Segment=json.dumps(flights(itinerary, passengers)),
        **overrides,
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rows_equal(df, *expected):
    assert rows(df) == sorted(expected, key=repr)


@pytest.fixture
def airports(spark):
    return table(spark, AIRPORTS, AIRPORTS_SCHEMA)


@pytest.fixture
def bookings(spark):
    """Bookings covering a duplicate domestic trip, a return trip, an ID collision, an unknown origin and no segments."""
    booking_rows = [
        *[party("a", "LHR-MAN", "2", TransactionDateUTC=JANUARY)] * 2,
        party("b", "LHR-JFK-LHR", "3", OneWayOrReturn=" RETURN"),
        party("c", "MAN-JFK", "n/a", TransactionDateUTC=FEBRUARY, OneWayOrReturn=None),
        party("c", "JFK-CDG", "1"),
        party(None, "lhr-CDG", "0"),
        booking("d", Segment="[ ]"),
    ]
    return table(spark, booking_rows, BOOKINGS_SCHEMA)


def test_market_aggregations(bookings, airports):
    enriched_df = enrich(bookings, airports)
    assert_rows_equal(
        markets.country_pair_flows(enriched_df),
        *(
            (UK, UK, 1, 2, 1 / 3),
            (UK, US, 2, 6, 2 / 3),
            (US, "France", 1, 1, 1.0),
            (None, "France", 0, 0, None),
        ),
    )
    assert_rows_equal(
        markets.region_rollup(bookings, airports),
        *(
            ("country", "Europe", UK, 3, 2),
            ("country", "North America", US, 1, 1),
            ("country", None, None, 0, 1),
        ),
        *(
            ("region", "Europe", None, 3, 2),
            ("region", "North America", None, 1, 1),
            ("region", None, None, 0, 1),
        ),
        ("total", None, None, 3, 4),
    )
    assert_rows_equal(
        markets.top_routes(bookings, airports, per_country=2),
        *((UK, 1, "LHR", "JFK", 1), (UK, 2, "LHR", "MAN", 1), (US, 1, "JFK", "CDG", 1)),
    )
    assert_rows_equal(
        markets.trip_type_mix(enriched_df),
        *((UK, "Domestic", 1, 0, 0, 0.0), (UK, "International", 0, 1, 1, 1.0)),
        *((US, "International", 1, 0, 0, 0.0), (None, "International", 0, 0, 0, None)),
    )
    assert_rows_equal(
        markets.party_sizes(bookings, airports),
        (UK, 2, 2.5, 2, 3, 3, 3),
        (US, 1, 1.0, 1, 1, 1, 1),
    )


def test_growth_is_null_after_month_without_bookings(spark):
    month_id_pairs = [(1, "a"), (2, "b"), (2, "c"), (2, "c"), (4, "d")]
    booking_rows = [
        (UK, "Domestic", datetime(2024, month, 9), unique_id)
        for month, unique_id in month_id_pairs
    ]
    booking_rows += [(UK, "Domestic", None, "e")]
    schema = "OriginCountry string, JourneyType string, TransactionDateUTC timestamp_ntz, UniqueId string"
    assert_rows_equal(
        trends.monthly_journey_trend(table(spark, booking_rows, schema)).drop(
            "OriginCountry", "JourneyType"
        ),
        *(
            (date(2024, 1, 1), 1, 0, None, 1),
            (date(2024, 2, 1), 2, 1, 1.0, 3),
            (date(2024, 4, 1), 1, 0, None, 4),
        ),
    )


def test_volume_alert_threshold_boundaries(spark):
    cases = {
        "twice": (28, 20),
        "above": (28, 21),
        "half": (28, 5),
        "below": (28, 4),
        "young": (27, 99),
    }
    daily_counts = [
        (name, date(2024, 1, 1) + timedelta(day), last_count if day == last_day else 10)
        for name, (last_day, last_count) in cases.items()
        for day in range(last_day + 1)
    ]
    schema = "OriginCountry string, booking_date date, transaction_count bigint"
    alerts_df = trends.volume_alerts(table(spark, daily_counts, schema)).filter(
        "alert != 'none'"
    )
    assert_rows_equal(
        alerts_df.drop("booking_date"),
        ("above", 21, 10.0, "spike"),
        ("below", 4, 10.0, "drop"),
    )


def test_airport_traffic_and_connection_hubs(spark, bookings):
    assert_rows_equal(
        network.airport_traffic(bookings),
        *(("LHR", 2, 1, 5, 3, 2), ("MAN", 1, 1, 0, 2, 1), ("JFK", 2, 2, 4, 3, 2)),
        *(("CDG", 0, 2, 0, 1, 0), ("lhr", 1, 0, 0, 0, 1)),
    )
    two_leg_segments = [
        flights("MAN-LHR-JFK")[0],
        flights("MAN-LHR-JFK")[1] | {"LegNumber": "2"},
    ]
    trips = [booking("a", "MAN-LHR-JFK")] * 2 + [
        booking("b", "CDG-LHR-JFK"),
        booking("b", "MAN-LHR-JFK"),
    ]
    trips += [
        booking("", "CDG-LHR-MAN"),
        booking("c", Segment=json.dumps(two_leg_segments)),
    ]
    assert_rows_equal(
        network.connection_hubs(table(spark, trips, BOOKINGS_SCHEMA)), ("LHR", 2, 2, 2)
    )


def test_booking_audits(spark, bookings, airports):
    cases = {
        "null": None,
        "invalid_json": "[1",
        "not_array": "{}",
        "empty_array": " [ ]",
        "kept": "[null]",
    }
    malformed_df = table(
        spark,
        [booking(name, Segment=text) for name, text in cases.items()],
        BOOKINGS_SCHEMA,
    )
    assert_rows_equal(
        audits.find_dropped_bookings(malformed_df).select("UniqueId", "reason"),
        *((name, name) for name in list(cases)[:4]),
    )
    assert_rows_equal(
        audits.classify_duplicate_ids(bookings),
        *(
            ("a", 2, 1, 1, "copy", JANUARY, JANUARY),
            ("c", 2, 2, 2, "clash", FEBRUARY, SOLD_AT),
        ),
    )
    assert_rows_equal(
        audits.find_unknown_airport_codes(bookings, airports),
        ("lhr", "unlisted", 1, 0, "LHR"),
    )
    assert_rows_equal(
        audits.reconcile_layers(
            bookings, airports.union(airports.filter("AirportCode = 'MAN'"))
        ),
        *((date(2024, 1, 1), 2, 0, 2, 4, 1, 1), (date(2024, 2, 1), 1, 0, 1, 2, 1, 1)),
        (date(2024, 3, 1), 4, 1, 4, 4, 4, 2),
    )
    segments = flights("LHR-CDG-JFK")
    trips = [
        ("reversed", segments[::-1]),
        ("headless", segments[1:]),
        ("twice", [segments[0], segments[0]]),
    ]
    trips = table(
        spark,
        [
            booking(name, "LHR-CDG-JFK", Segment=json.dumps(segs))
            for name, segs in trips
        ],
        BOOKINGS_SCHEMA,
    )
    assert_rows_equal(
        audits.find_inconsistent_itineraries(trips).drop(
            "TransactionDateUTC", "Itinerary"
        ),
        *(
            ("headless", 1, False, True, False, False),
            ("twice", 2, False, False, True, False),
        ),
    )


def test_json_parsing_preserves_number_literals_and_rejects_nan(spark):
    numbers = ["1.50", "1e2", "1e400", "-0", "12345678901234567890.5"]
    template = json.dumps(flights("LHR-JFK", "#"))
    payloads = [template.replace('"#"', number) for number in numbers] + [
        template.replace('"#"}', "2.0}, 7.10")
    ]
    errors_df = audits.count_segment_field_errors(
        table(spark, [booking("a", Segment=text) for text in payloads], BOOKINGS_SCHEMA)
    )
    assert {row.raw_text for row in errors_df.collect()} == {*numbers, "2.0", ""}

    lines = [
        f'{{"Itinerary": "a: 1.0, \\"[2.0]", "UniqueId": {number}, "Segment": [{number} ]}}'
        for number in numbers
    ]
    lines += ['{"Segment": [{"n": NaN}]}', '{"a": 01.5}', '{"a": 1, 2.5}', '{"a": 1.}']
    feed_df = feed_table(spark, feed_rows("f", SOLD_AT, lines))
    parsed_df = json_lines.parse_lines(feed_df, ["UniqueId", "Segment", "Itinerary"])
    assert_rows_equal(
        parsed_df.select("line_kind", "UniqueId", "Segment", "Itinerary"),
        *(("record", number, f"[{number}]", 'a: 1.0, "[2.0]') for number in numbers),
        *[("bad", None, None, None)] * 4,
    )


def test_feed_audits(spark):
    def make_record(**offset):
        return record(
            "a",
            TransactionDateUTC=str(datetime(2024, 3, 1, 10, 30) + timedelta(**offset)),
        )

    lines = [
        make_record(hours=-2),
        make_record(hours=-2, milliseconds=-1),
        make_record(seconds=1),
    ]
    lines += [{"UniqueId": 7, "Channel": None}, "", "{"]
    feed_df = feed_table(spark, feed_rows("f", datetime(2024, 3, 1, 10, 30), lines))
    assert_rows_equal(
        feed.compute_freshness(feed_df),
        (datetime(2024, 3, 1, 10), 1, 4, 1, 1, 1, 1, datetime(2024, 3, 1, 10, 30, 1)),
    )
    assert_rows_equal(
        feed.detect_schema_drift(feed_df).drop("object_key"),
        *(("UniqueId", "retyped", 1, 4), ("Channel", "added", 1, 4)),
        *((name, "missing", 1, 4) for name in record("a") if name != "UniqueId"),
    )


def test_airport_and_export_audits(spark, bookings, airports):
    original, updated = (
        {"AirportCode": "MAN", "CountryName": name} for name in (UK, "Mancunia")
    )
    uploads = [
        (1, original),
        (1, {"AirportCode": "OLD"}),
        (2, updated),
        (2, "{"),
        (3, updated),
        (3, updated),
    ]
    lines = [
        (datetime(2024, 1, day), line if line == "{" else json.dumps(line))
        for day, line in uploads
    ]
    assert_rows_equal(
        airport_audits.diff_snapshots(
            table(spark, lines, "uploaded_at timestamp_ntz, line string")
        ),
        *(
            (datetime(2024, 1, 3), *change, None)
            for change in [("added", "MAN", "Mancunia"), ("removed", "MAN", UK)]
        ),
        (datetime(2024, 1, 3), "removed", "OLD", None, None),
    )
    new_airports_df = table(
        spark,
        [*AIRPORTS[:1], ("MAN", "Mancunia", None), *AIRPORTS[2:]],
        AIRPORTS_SCHEMA,
    )
    assert_rows_equal(
        airport_audits.compute_update_impact(bookings, airports, new_airports_df),
        (UK, 3, 2, 1, 0),
        ("Mancunia", 0, 1, 0, 0),
    )

    payments = [
        {"BookingId": booking_id} for booking_id in ("a", "a", "z", "y", "", None)
    ] + ['{"BookingId": "b", "n": NaN}', "{"]
    references_df = exports.count_booking_references(
        feed_table(spark, feed_rows("p", SOLD_AT, payments)), bookings
    )
    assert_rows_equal(references_df, ("p", 7, 2, 3, 2, 2, 2, "y"))
