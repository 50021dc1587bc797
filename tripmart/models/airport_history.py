"""Airport history (SCD Type 2), so that later uploads do not change the countries of earlier bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.models.enriched import add_journey
from tripmart.operators.skew import LookupTable
from tripmart.session import checkpoint
from tripmart.sources.airport_feed import get_loadable_entries


def build_country_history(airport_feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive uploads that contain an (``AirportCode``, ``CountryName``) pair.

    Each row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for current rows.
    """
    key_cols = ("AirportCode", "CountryName")
    run_id_expr = f"upload_no - dense_rank() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY upload_no) AS run"
    return (
        get_loadable_entries(airport_feed)
        .filter("AirportCode IS NOT NULL")
        .selectExpr("*", run_id_expr)
        .groupBy(*key_cols, "run")
        .agg(
            expr("min(uploaded_at) AS valid_from"),
            expr("max_by(replaced_at, upload_no) AS valid_to"),
        )
        .drop("run")
    )


def add_journey_as_of(
    bookings: DataFrame, history: DataFrame, time_col: str
) -> DataFrame:
    """Add both countries and the journey type as of each row's ``time_col``; countries are null before any upload.

    An airport only gets a new version when it changes. Its versions are collected into a single lookup row, which
    turns the range join on time into an equi-join.
    """
    versions = expr(
        "collect_list(struct(CountryName, valid_from, valid_to)) AS versions"
    )
    lookup = LookupTable(checkpoint(history.groupBy("AirportCode").agg(versions)))
    is_valid = f"version.valid_from <= {time_col} AND coalesce({time_col} < version.valid_to, true)"
    valid_versions = f"filter(versions, version -> {is_valid})"

    def add_country(df: DataFrame, code_col: str, country_col: str) -> DataFrame:
        joined_df = lookup.join(df, code_col, ["versions"])
        return joined_df.selectExpr(
            "*", f"explode_outer({valid_versions}.CountryName) AS {country_col}"
        ).drop("versions")

    return add_journey(bookings, add_country)
