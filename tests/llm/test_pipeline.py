"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_sentence,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows


def write_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = table(
        spark, [(1, random_sentence(30, 15))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_sentence(20, 60)
    unique_text = random_sentence(21, 200)
    rows = [
        (19, f"{passage} {'# ' * 30}"),
        (20, f"{passage}\n{random_sentence(22, 100)}"),
        (21, f"{passage}\n{random_sentence(22, 100)}".replace("a", "A")),
        (22, f"{unique_text} {passage}"),
        (23, f"{random_sentence(23, 100)} {random_sentence(30, 15)}"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS + rows)
    )
    expected_texts = {
        6: [EDGE_CASE_ROWS[5][1]],
        7: [random_sentence(7, 80)],
        8: [random_sentence(8, 80), random_sentence(9, 80)],
        None: [random_sentence(10, 80)],
        20: [rows[1][1]],
        22: [unique_text],
    }
    expected = [
        (doc_id, sum(len(reference_token_ids(text)) for text in texts))
        for doc_id, texts in expected_texts.items()
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), expected)


def test_stages_accept_empty_input_and_preserve_schema(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [collect_sorted_rows(result) for result in results] == [[]] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
