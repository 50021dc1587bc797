"""Column descriptions for the raw tables and models. A column name has the same meaning in every table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

COLUMN_DESCRIPTIONS = {
    "UniqueId": "The booking's id. Resent and amended bookings repeat it.",
    "TransactionDateUTC": "When the booking was sold, in UTC, to the millisecond.",
    "Itinerary": "The airports visited, joined by hyphens, as the seller stated them.",
    "OriginAirportCode": "Where the whole trip starts.",
    "DestinationAirportCode": "The far end of the whole trip.",
    "OneWayOrReturn": "The seller's label for the kind of trip, in any spelling.",
    "Segment": "The booking's flights, as a JSON array.",
    "DepartureAirportCode": "Where this flight takes off; empty if the booking does not say.",
    "ArrivalAirportCode": "Where this flight lands; empty if the booking does not say.",
    "SegmentNumber": "The flight's place in the trip, from 1; null if unreadable.",
    "LegNumber": "1 on the way out, 2 on the way home, more on tours; null if unreadable.",
    "NumberOfPassengers": "How many people are booked on this flight; null if unreadable.",
    "AirportCode": "The airport's three letters. Bookings must spell them exactly so.",
    "CountryName": "The country that the airport list gives.",
    "Region": "The part of the world that the airport list gives.",
    "OriginCountry": "The country of the trip's origin; null if that airport is not listed.",
    "DestinationCountry": "The country of the trip's destination; null if that airport is not listed.",
    "NumberOfSegments": "How many different airports the flights under this id take off from.",
    "JourneyType": "Domestic if both countries are known and the same, else International.",
    "TransactionCount": "How many different booking ids start in the country.",
    "DomesticTransactions": "How many of those ids have a domestic trip.",
    "InternationalTransactions": "How many of those ids have an international trip. An id can have both.",
    "AverageSegmentsPerTransaction": "The mean NumberOfSegments over flights, so long trips weigh more.",
}


def described(model: DataFrame) -> DataFrame:
    """Attach the descriptions to ``model`` as column comments, which appear in ``DESCRIBE`` and BI tools."""
    fields = [
        StructField(field.name, field.dataType, metadata=_comment_metadata(field))
        for field in model.schema
    ]
    return model.to(StructType(fields))


def get_column_description(field: StructField) -> str | None:
    """Return the column's existing comment, falling back to its entry in ``COLUMN_DESCRIPTIONS``."""
    return field.metadata.get("comment") or COLUMN_DESCRIPTIONS.get(field.name)


def _comment_metadata(field: StructField) -> dict[str, str]:
    description = get_column_description(field)
    return {"comment": description} if description else {}
