"""Schema definitions for the booking and airport sources, and validation of required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

BOOKING_FIELDS = (
    "UniqueId",
    "TransactionDateUTC",
    "Itinerary",
    "OriginAirportCode",
    "DestinationAirportCode",
    "OneWayOrReturn",
    "Segment",
)
AIRPORT_FIELDS = ("AirportCode", "CountryName", "Region")

# Fields of each element in a booking's Segment array.
SEGMENT_CODE_FIELDS = ("DepartureAirportCode", "ArrivalAirportCode")
SEGMENT_NUMBER_FIELDS = ("SegmentNumber", "LegNumber", "NumberOfPassengers")
SEGMENT_FIELDS = SEGMENT_CODE_FIELDS + SEGMENT_NUMBER_FIELDS

# One row per line of a booking file, with its object key, line number and arrival time.
FEED_SCHEMA = "object_key string, line_no bigint, arrived_at timestamp_ntz, line string"


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns required by a model."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``. Matching is case-sensitive."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"The {source} table lacks the columns {', '.join(missing)}."
        )
