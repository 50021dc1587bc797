"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` columns. Each result is materialized before the next stage starts, and temporary tables are dropped.

When run as a job, ``spark-submit corpus_pipeline.py <data folder> --warehouse <folder>`` publishes each stage's output
as a table and resumes from the first unpublished stage after an interruption. It requires a secret surrogate key.

Every stage processes long texts without truncation and returns no rows for empty input. All but the last pass extra
columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.language import fit_language_identifier
from tripmart.llm.packing import pack_documents
from tripmart.llm.queries import (
    END_OF_DOCUMENT_ID,
    SURROGATE_KEY_SETTING,
    TRIAL_SURROGATE_KEY,
    get_surrogate_key,
)
from tripmart.llm.surrogates import replace_personal_data
from tripmart.session import build_session, materialize, temporary_tables
from tripmart.sources.tables import read_table
from tripmart.storage.warehouse import Warehouse

_JOB = "corpus_pipeline"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages in the documents' labels.

    Null and empty texts are dropped. Unlabelled rows are classified but not used for training. Duplicate rows are
    kept or dropped together.
    """
    return fit_language_identifier(docs).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (80% similarity on 5-word shingles) and keep the smallest id in each cluster.

    Null ids sort last, and duplicate rows are reduced to one. Null and empty texts never match and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Only the text is checked, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_with_surrogates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars``.

    No rows are dropped, and identical texts remain identical. A null text yields a null text and a null ``n_chars``.
    """
    pseudonymized_df = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    Every row is packed, including duplicates and null ids. A null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs, END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_with_surrogates),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), name, lasting=True)
    return docs


def run_and_publish(warehouse: Warehouse, data_dir: str) -> dict[str, int]:
    """Publish each stage's output as ``corpus.<stage>`` and return the row count per stage.

    Stages already published by an earlier run on ``data_dir`` are skipped, so the input tables must not change between
    runs. Raises ValueError if the warehouse was initialized from a different directory.
    """
    spark = warehouse.spark
    if (recorded_dir := warehouse.progress(_JOB, data_dir)) != data_dir:
        raise ValueError(
            f"{warehouse.root} holds the corpus of {recorded_dir}; choose another warehouse."
        )
    docs = read_table(spark, data_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        table = f"corpus.{name}"
        if warehouse.current(table) is None:
            with temporary_tables(spark):
                warehouse.publish(
                    warehouse.draft(table, stage(spark, docs, data_dir)),
                    progress={_JOB: data_dir},
                )
        docs = warehouse.read(table)
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stages' results"
    )
    parser.add_argument(
        "--database", default="training", help="prefix of the schema in the catalog"
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(),
        args.warehouse,
        args.database,
    )
    if get_surrogate_key(warehouse.spark) in (b"", TRIAL_SURROGATE_KEY.encode()):
        parser.error(
            f"set {SURROGATE_KEY_SETTING} to a secret of your own, or the surrogates can be traced back"
        )
    for name, row_count in run_and_publish(warehouse, args.data_dir).items():
        print(f"{name:20}{row_count:>16,} rows")


if __name__ == "__main__":
    main()
