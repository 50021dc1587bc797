"""Test helpers: Spark session setup, synthetic booking data, and result comparison against DuckDB."""

import itertools
import json
import math
import tempfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.schemas import AIRPORT_FIELDS, BOOKING_FIELDS, FEED_SCHEMA
from tripmart.session import build_session
from tripmart.storage.warehouse import Warehouse

BOOKINGS_SCHEMA = (
    "UniqueId string, TransactionDateUTC timestamp_ntz, Itinerary string, OriginAirportCode string, "
    "DestinationAirportCode string, OneWayOrReturn string, Segment string"
)
AIRPORTS_SCHEMA = "AirportCode string, CountryName string, Region string"
AIRPORTS = [
    ("LHR", "United Kingdom", "Europe"),
    ("MAN", "United Kingdom", "Europe"),
    ("CDG", "France", "Europe"),
    ("JFK", "United States", "North America"),
]
SOLD_AT = datetime(2024, 3, 1, 10, 0, 0, 123000)


def start_session(base_dir):
    """Start a local session in a time zone with daylight saving, to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, values):
    """Temporarily set Spark configs. They are unset on exit, so use only for configs left at their defaults."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def table(spark, rows, schema):
    """Create a DataFrame from ``rows`` via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def flights(itinerary, passengers="1"):
    """Build the segment list for an itinerary such as 'LHR-JFK-LHR'."""
    stops = itinerary.split("-")
    return [
        {
            "DepartureAirportCode": departure,
            "ArrivalAirportCode": arrival,
            "SegmentNumber": str(segment_number),
            "LegNumber": "1",
            "NumberOfPassengers": passengers,
        }
        for segment_number, (departure, arrival) in enumerate(
            zip(stops, stops[1:]), start=1
        )
    ]


def record(unique_id, itinerary="LHR-JFK", **changes):
    """Build a synthetic booking record in the source file format."""
    stops = itinerary.split("-")
    return {
        "UniqueId": unique_id,
        "TransactionDateUTC": f"{SOLD_AT} UTC",
        "Itinerary": itinerary,
        "OriginAirportCode": stops[0],
        "DestinationAirportCode": stops[len(stops) // 2],
        "OneWayOrReturn": "Return" if stops[0] == stops[-1] else "One Way",
        "Segment": flights(itinerary),
    } | changes


def booking(unique_id, itinerary="LHR-JFK", **changes):
    """Build a synthetic booking as a row of the raw table."""
    stored_fields = {
        "TransactionDateUTC": SOLD_AT,
        "Segment": json.dumps(flights(itinerary)),
    }
    fields = record(unique_id, itinerary) | stored_fields | changes
    return tuple(fields[name] for name in BOOKING_FIELDS)


def to_json_line(item):
    return item if isinstance(item, str) else json.dumps(item)


def feed_rows(object_key, arrived_at, items, first_line=1):
    return [
        (object_key, line_no, arrived_at, to_json_line(item))
        for line_no, item in enumerate(items, start=first_line)
    ]


def feed_table(spark, rows):
    return table(spark, rows, FEED_SCHEMA)


def airport_feed_table(spark, uploads):
    """Create a DataFrame of feed lines from a mapping of upload time to airport tuples or raw lines."""
    rows = [
        (
            uploaded_at,
            line_no,
            (
                item
                if isinstance(item, str)
                else to_json_line(dict(zip(AIRPORT_FIELDS, item)))
            ),
        )
        for uploaded_at, items in uploads.items()
        for line_no, item in enumerate(items)
    ]
    return table(spark, rows, "uploaded_at timestamp_ntz, line_no bigint, line string")


def write_file(path, content):
    """Write bytes, text, or a list of records and raw lines as JSON Lines."""
    if isinstance(content, list):
        content = "".join(to_json_line(item) + "\n" for item in content)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


class Stopped(Exception):
    """Simulates a crash of the whole application."""


@contextmanager
def stop_before_publishing(monkeypatch, after=0):
    """Allow ``after`` publishes, then expect the block to crash between writing its drafts and publishing them."""
    original_publish = Warehouse.publish
    call_counter = itertools.count()

    def failing_publish(self, *drafts, **kwargs):
        if next(call_counter) >= after:
            raise Stopped
        original_publish(self, *drafts, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "publish", failing_publish)
        yield


def rows_of(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class ActionMetrics:
    """Job, I/O and shuffle metrics for an action, taken from Spark's event log."""

    jobs: int
    queries: int
    bytes_read: int
    rows_read: int
    rows_shuffled: int
    rows_written: int

    @property
    def rows_moved(self):
        return self.rows_shuffled + self.rows_written


def measure_action(spark, base_dir, action):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=base_dir))
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    jobs = [
        event["Properties"]
        for event in events
        if event["Event"] == "SparkListenerJobStart"
    ]

    def sum_metric(group, metric):
        return sum(
            task_metrics[group][metric]
            for event in events
            if (task_metrics := event.get("Task Metrics"))
        )

    return ActionMetrics(
        len(jobs),
        len({job.get("spark.sql.execution.id") for job in jobs} - {None}),
        sum_metric("Input Metrics", "Bytes Read"),
        sum_metric("Input Metrics", "Records Read"),
        sum_metric("Shuffle Write Metrics", "Shuffle Records Written"),
        sum_metric("Output Metrics", "Records Written"),
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    expected = Counter(map(_normalize_value, result.fetchall()))
    actual = Counter(map(_normalize_value, df.collect()))
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"
