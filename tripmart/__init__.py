"""Transform raw JSON files of flight bookings into validated, query-ready tables with Spark."""

__version__ = "0.1.0"
