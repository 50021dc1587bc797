"""A small data folder, made up for the tests, in which a third of the rows share a key and little is well-formed."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import (
    AIRPORTS,
    AIRPORTS_SCHEMA,
    BOOKINGS_SCHEMA,
    to_json_line,
    booking,
    feed_rows,
    flights,
    record,
)
from tripmart.schemas import FEED_SCHEMA

AIRPORT_CODES = [
    "LHR",
    "LHR",
    "MAN",
    "CDG",
    "JFK",
    "DUP",
    "TWO",
    "NIL",
    "ZZZ",
    "lhr",
    " CDG",
    "ÄÖÜ",
]
EDGE_CASE_AIRPORTS = [
    ("DUP", "France", "Europe"),
    ("DUP", "France", "Europe"),
    ("TWO", "France", "Europe"),
    ("TWO", "Côte d'Azur, La", None),
    ("NIL", None, "Europe"),
    (None, "Nowhere", None),
    ("", "", ""),
]
EDGE_CASE_SEGMENTS = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    "42",
    '"[1]"',
    '{"DepartureAirportCode": "LHR"}',
    '[{"DepartureAirportCode": "LHR"',
    '[{"DepartureAirportCode": "LHR"}] trailing',
    '[{"DepartureAirportCode": "LHR"}],[{}]',
    "[{'DepartureAirportCode': 'LHR'}]",
    '[null, 7, "text", [], {}, "{\\"DepartureAirportCode\\": \\"LHR\\"}", {"ArrivalAirportCode": "JFK"}]',
    '[{"departureairportcode": "LHR", "ArrivalAirportCode": null, "SegmentNumber": 2, "LegNumber": 1.0}]',
    '[{"DepartureAirportCode": 7, "ArrivalAirportCode": {"a": [true]}, '
    '"SegmentNumber": "2147483647", "LegNumber": "-1"}]',
    '[{"DepartureAirportCode": "L\\u0048R", "ArrivalAirportCode": "a\\"b", "NumberOfPassengers": "2147483648"}]',
    '\n[\n {"NumberOfPassengers": "+02", "SegmentNumber": " 1", '
    '"DepartureAirportCode": "MAN", "ArrivalAirportCode": "MAN"}\n]\n',
]
# 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00.999999 UTC",
    "2024-03-10T08:00:00+05:30",
    "2024-03-09T23:59:59.5-08:00",
    " 03/10/2024 02:00:00\t",
    "2024/03/09 02:30:00Z",
    "2024-03-10",
    "02/29/2024",
    "1969-12-31 23:59:59.9995",
    "2024/03/10",
    "03/10/2024T02:00:00",
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-3-1",
    "2024",
    "",
    None,
]
MALFORMED_LINES = [
    "42",
    "plain text",
    '{"UniqueId": "a"}{"UniqueId": "b"}',
    '{"UniqueId": "a"},',
    '{"UniqueId": "a',
    "[{}]",
    "null",
]
ARRIVED_AT = datetime(2024, 3, 10, 2, 30)


def _random_itinerary(rng):
    return "-".join(rng.choice(AIRPORT_CODES) for _ in range(rng.randint(2, 5)))


def _generate_bookings(rng):
    edge_case_ids = [None, "", "hot"]
    rows = []
    for i in range(9000):
        if rng.random() < 0.1:
            unique_id = rng.choice(edge_case_ids)
        else:
            unique_id = "hot" if i % 3 == 0 else f"b{rng.randrange(5000)}"
        sold_at = datetime(2023, 12, 20, 2, 30) + timedelta(
            days=rng.randrange(90), milliseconds=rng.randrange(3)
        )
        itinerary = _random_itinerary(rng)
        overrides = {
            "TransactionDateUTC": None if rng.random() < 0.02 else sold_at,
            "OneWayOrReturn": rng.choice(
                ["Return", "RETURN", "one way ", "One Way", "?", None]
            ),
            "Segment": json.dumps(
                flights(itinerary, rng.choice(["1", "2", "9", "0", "n/a"]))[
                    :: rng.choice([1, 1, -1])
                ]
            ),
        }
        if rng.random() < 0.05:
            overrides["Segment"] = rng.choice(EDGE_CASE_SEGMENTS)
        if rng.random() < 0.03:
            overrides[
                rng.choice(["OriginAirportCode", "DestinationAirportCode", "Itinerary"])
            ] = None
        rows.append(booking(unique_id, itinerary, **overrides))
    return rows + rows[:200] + [booking("copy")] * 3000


def _random_record(rng):
    unique_id = rng.choice(
        [None, "", "hot", "hot", 17, f"b{rng.randrange(50)}", f"n{rng.randrange(200)}"]
    )
    fields = record(
        unique_id,
        _random_itinerary(rng),
        TransactionDateUTC=rng.choice(TIMESTAMP_STRINGS),
    )
    anomaly_type = rng.randrange(12)
    if anomaly_type == 0:
        fields["Segment"] = rng.choice(
            [None, [], {}, "cut", [1, {}], json.dumps(flights("LHR-MAN"))]
        )
    elif anomaly_type == 1:
        del fields[rng.choice(list(fields))]
    elif anomaly_type == 2:
        fields |= {"uniqueid": "other", "Agency": {"Name": 'x"y\\'}, "Itinerary": ["a"]}
    return fields


def _generate_booking_feed(rng):
    rows = []
    for file_no in range(6):
        items = (
            [_random_record(rng) for _ in range(60)]
            + ["", " \t", "{}"]
            + [record("resent")] * 20
        )
        rows += feed_rows(
            f"feed/{file_no}.json",
            ARRIVED_AT + timedelta(hours=12 * file_no),
            items + MALFORMED_LINES * (file_no == 2),
        )
    return rows + feed_rows("feed/blank.json", ARRIVED_AT - timedelta(days=1), [""])


def _generate_airport_feed():
    records = [
        dict(zip(("AirportCode", "CountryName", "Region"), row))
        for row in AIRPORTS + EDGE_CASE_AIRPORTS
    ]
    uploads = [
        records,
        ["{}"],
        records[2:] + [{"AirportCode": 7}],
        records + ["{"],
        records[:3] + ["", "{}"],
        [" "],
    ]
    return [
        (ARRIVED_AT + timedelta(hours=hour), line_no, to_json_line(item))
        for hour, items in enumerate(uploads)
        for line_no, item in enumerate(items)
    ]


def _generate_uploads(rng):
    records = [_random_record(rng) for _ in range(3)]
    jsonl = "\r\n\r\n".join(map(json.dumps, records))
    texts = [
        *(
            json.dumps(records[0]),
            json.dumps(records[0], indent=2),
            json.dumps(records),
            json.dumps(records, indent=2),
        ),
        *(
            jsonl,
            jsonl + "\n42",
            jsonl[:-3],
            json.dumps(records[0], indent=2) * 2,
            json.dumps(records) + "\n[]",
        ),
        *("", " \n", "[]", "{}", "[{}, {}]", "{}\n{}", '[{}, {"x": null}]'),
        *("[null]", "[1]", '["{}"]', "[[]]", "null", '"x"'),
    ]
    bodies = [text.encode() for text in texts] + [b'{"UniqueId": "caf\xe9"}']
    filenames = ["a.json", "A.json", "_a.json.json", "a.JSON", "a.jsonl"]
    return [
        (f"up/{i}/{name}", ARRIVED_AT, body)
        for i, body in enumerate(bodies)
        for name in filenames
    ]


def _generate_exports():
    def make_edge_case_record(i):
        return {
            "when": TIMESTAMP_STRINGS[0] if i % 10 else "soon",
            "eighty": "2024-01-02" if i < 80 or i >= 100 else "none",
            "late": (
                {"on": "01/02/2024", "deep": {"er": {"still": {"more": i}}}}
                if i > 110
                else None
            ),
            "mixed": [1, "12", {"k": "v"}, True, None][i % 5],
            "lists": [[1, 'q"'], "12", 12, [], None, [[{"a": None}]]][i % 6],
            "huge": 2**63 if i == 7 else i,
            "ratio": [1, 2.5, float("nan"), None][i % 4],
            "flag": i % 2 == 0,
            "never": None,
            "nothing": {},
            "note": ["a UTC b", " DUTCH ", "NaN"][i % 3],
            "Note": " DUTCH ",
            "dot.ted key": "",
        }

    files = {
        "x/Odd name.json": [make_edge_case_record(i) for i in range(130)] + [""],
        "x/collides.json": [{"a_b": 1, "a": {"b": 2}}],
        "x/broken.json": [{"a": 1}, '{"a": 1} {"a": 2}'],
        "x/links.json": [
            {"BookingId": value}
            for value in ("hot", "hot", "copy", "HOT", "gone", "gone", "", None)
        ],
        "x/empty.json": ["{}", " "],
    }
    return [
        (key, 3 * i, to_json_line(item))
        for key, items in files.items()
        for i, item in enumerate(items)
    ]


def _generate_quotes(rng):
    def make_text():
        return rng.choice([None, "", " DUTCH\t", " a UTC b ", "UTCUTC", "utc", "予約"])

    def make_price():
        amount = rng.choice([None, 1.5, float("nan"), float("inf")])
        return {
            "currency": make_text(),
            "amount": amount,
            "taxes": rng.choice([None, {"airport": amount, "fuel": 0.1}]),
        }

    def make_quote(i):
        route = rng.choice([None, {"origin": make_text(), "destination": "LHR"}])
        cabins = rng.choice([None, [], [None, 'a"b', "é"]])
        legs = rng.choice([None, [], [None, {"carrier": None, "flight_no": 1}]])
        timestamps = [rng.choice(TIMESTAMP_STRINGS) for _ in range(3)]
        sparse_date = "2024-01-01" if i % 45 == 44 else None
        flags = (rng.choice([None, 2]), rng.choice([None, True, False]))
        texts = (
            sparse_date,
            TIMESTAMP_STRINGS[0],
            "2024/01/01",
            make_text(),
            rng.choice([" DUTCH", "_UTC"]),
            None,
        )
        return (
            100 * i - 7,
            make_text(),
            route,
            rng.choice([None, make_price()]),
            *flags,
            cabins,
            legs,
            *timestamps,
            *texts,
        )

    rows = [make_quote(i) for i in range(600)]
    rng.shuffle(rows)
    return rows


QUOTES_SCHEMA = (
    "record_no bigint, booking_ref string, route struct<origin: string, destination: string>, "
    "price struct<currency: string, amount: double, taxes: struct<airport: double, fuel: float>>, seats int, "
    "refundable boolean, cabins array<string>, legs array<struct<carrier: string, flight_no: int>>, quoted_at string, "
    "expires_at string, travel_date string, ticketed_at string, valid_from string, promo_day string, remarks string, "
    "agent_language string, voucher string"
)
FILES_SCHEMA = "object_key string, uploaded_at timestamp_ntz, body binary"


def write_table(path, rows, schema):
    """Write rows to a single Parquet file. Requires an active SparkSession to parse the DDL schema."""
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        path,
    )


def write(output_dir, empty=False):
    """Write all tables to ``output_dir`` and return it. If ``empty`` is set, write the schemas with no rows."""
    rng = random.Random(7)
    uploads = _generate_uploads(rng)
    tables = {
        "bookings": (_generate_bookings(rng), BOOKINGS_SCHEMA),
        "airports": (AIRPORTS + EDGE_CASE_AIRPORTS, AIRPORTS_SCHEMA),
        "booking_feed": (_generate_booking_feed(rng), FEED_SCHEMA),
        "airport_feed": (
            _generate_airport_feed(),
            "uploaded_at timestamp_ntz, line_no bigint, line string",
        ),
        "booking_uploads": (uploads, FILES_SCHEMA),
        "bucket_files": (
            [
                (f"in/{i}.json", ts, body)
                for i, (_, ts, body) in enumerate(uploads[::5])
            ],
            FILES_SCHEMA,
        ),
        "export_lines": (
            _generate_exports(),
            "object_key string, line_no bigint, line string",
        ),
        "fare_quotes": (_generate_quotes(rng), QUOTES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_table(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    return output_dir
