"""Test helpers for building synthetic texts and DataFrames with edge-case rows and columns."""

import random

# Column names that collide with the operators' internal helper columns.
CONFLICTING_COLUMNS = (
    "key",
    "text_key",
    "verdict",
    "kept_id",
    "redrawn",
    "rewritten",
    "shard",
    "size",
    "group",
    "partition",
)


def random_text(seed, num_words, letters="abcdefghijklmnop"):
    """Return deterministic random text that shares no phrases with text generated from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows and append ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
