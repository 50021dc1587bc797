"""Links between tables against plain sets. All values are made up for the tests."""

import random

from tests import by_hand
from tests.support import AIRPORTS, AIRPORTS_SCHEMA, rows_of, table, write_file
from tripmart import cli
from tripmart.plans.load_json import load_bucket
from tripmart.plans.load_sources import RAW_AIRPORTS_TABLE
from tripmart.reporting.links import LINKS_TABLE, discover_links


def test_discovered_links_match_reference_implementation(spark):
    rng = random.Random(0)
    string_values = [None, "", "a", "A", "a ", *map(str, range(30))]
    tables, column_values = {}, {}
    for name, size in (("large", 400), ("small", 12), ("tiny", 2), ("empty", 0)):
        rows = [
            (*rng.choices(string_values, k=2), rng.choice([None, *range(30)]), 1.0)
            for _ in range(size)
        ]
        tables[name] = table(
            spark, rows, "a string, b string, n bigint, x double"
        ).toDF("code", "Code", "n", "x")
        column_values |= {
            (name, column): [row[i] for row in rows]
            for i, column in enumerate(("code", "Code", "n"))
        }
    assert rows_of(discover_links(tables)) == dict.fromkeys(
        by_hand.links(column_values), 1
    )
    assert discover_links({"numbers": tables["large"].select("x")}).isEmpty()


def test_link_discovery_ignores_array_timestamp_and_boolean_columns(
    spark, warehouse, tmp_path
):
    shared_fields = {"tags": ["LHR"], "since": "2024-01-02", "open": True}
    write_file(
        tmp_path / "in/lounges.json",
        [
            {"at": {"code": code}} | shared_fields
            for code in ("LHR", "LHR", "XXX", "XXX")
        ],
    )
    write_file(tmp_path / "in/other.json", [shared_fields])
    load_bucket(warehouse, str(tmp_path / "in"))
    warehouse.replace(RAW_AIRPORTS_TABLE, table(spark, AIRPORTS, AIRPORTS_SCHEMA))
    assert (
        cli.main(
            ["links", "--warehouse", warehouse.root, "--database", warehouse.database]
        )
        == 0
    )
    assert set(rows_of(spark.table(warehouse.catalog_name(LINKS_TABLE)))) == {
        (
            "lounges.json",
            "at_code",
            RAW_AIRPORTS_TABLE,
            "AirportCode",
            2,
            4,
            1,
            2,
            0,
            0.5,
        ),
        (
            RAW_AIRPORTS_TABLE,
            "AirportCode",
            "lounges.json",
            "at_code",
            4,
            2,
            1,
            3,
            2,
            0.25,
        ),
    }
