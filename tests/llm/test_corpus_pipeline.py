"""End-to-end pipeline tests on synthetic documents, with a test case injected for each stage."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import documents, random_text
from tests.support import settings
from tripmart.llm.packing import piece_ids
from tripmart.llm.queries import SURROGATE_KEY_SETTING
from tripmart.llm.tokenizing import DEFAULT_TOKENIZER
from tripmart.session import materialize, get_checkpoint_dir


def run_pipeline(spark, data_dir, rows):
    docs = documents(spark, rows).withColumns(
        {"lang": expr("if(doc_id < 100, 'la', NULL)"), "n_chars": lit(0)}
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, random_text("item", 30))], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return (
        corpus_pipeline.run(spark, str(data_dir)).orderBy("doc_id", "start").collect()
    )


def list_materialized_tables(spark):
    return {
        marker.parent
        for marker in Path(get_checkpoint_dir(spark)).glob("tripmart/*/_SUCCESS")
    }


def test_applies_all_stages_and_drops_temporary_tables(spark, tmp_path):
    tables_before = list_materialized_tables(spark)
    clean_rows = [(doc_id, random_text(doc_id, 100)) for doc_id in range(60)] + [
        (107, random_text(107, 100_000))
    ]
    dirty_rows = [
        (100, random_text(0, 100, "αβγδεζ")),
        (101, None),
        (102, clean_rows[0][1]),
        (103, f"{clean_rows[1][1]} more"),
        (104, f"{random_text(104, 100)} {random_text('item', 30)}"),
        (105, f"{random_text(105, 100)} jane@example.com"),
        (106, ""),
    ]
    chunks = run_pipeline(spark, tmp_path, [*clean_rows, clean_rows[2], *dirty_rows])
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            piece_ids(chunk.ids, chunk.length).tolist()
        )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    pii_text = texts.pop(105)
    assert texts == dict(clean_rows)
    assert (
        pii_text.startswith(random_text(105, 100))
        and "@" in pii_text
        and "jane@example.com" not in pii_text
    )
    new_tables = [
        path.name.partition("-")[0]
        for path in list_materialized_tables(spark) - tables_before
    ]
    assert sorted(new_tables) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_interrupted_job_resumes_from_first_unpublished_stage(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    def drop_min_doc_id(spark, docs, data_dir):
        input_counts.append(docs.count())
        materialized_df = materialize(docs, "work")
        if len(input_counts) == 2:
            raise InterruptedError
        return materialized_df.filter(
            col("doc_id") > materialized_df.agg(F.min("doc_id")).first()[0]
        )

    input_counts = []
    tables_before = list_materialized_tables(spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_min_doc_id), ("second", drop_min_doc_id)],
    )
    documents(spark, enumerate("abcde")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_and_publish(warehouse, str(tmp_path))
    argv = [
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--database",
        warehouse.database,
    ]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert SURROGATE_KEY_SETTING in capsys.readouterr().err
    with settings(spark, {SURROGATE_KEY_SETTING: "made up for the test"}):
        corpus_pipeline.main(argv)
    assert input_counts == [5, 4, 4] and capsys.readouterr().out.split() == [
        "first",
        "4",
        "rows",
        "second",
        "3",
        "rows",
    ]
    assert sorted(row.text for row in warehouse.read("corpus.second").collect()) == [
        "c",
        "d",
        "e",
    ]
    assert list_materialized_tables(spark) == tables_before
    with pytest.raises(ValueError, match="another warehouse"):
        corpus_pipeline.run_and_publish(warehouse, str(tmp_path / "other"))


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
