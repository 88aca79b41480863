import hashlib

import pytest

import corpus_pipeline
from ownerline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    generate_prose,
    to_sorted_tuples,
)

BENCHMARK_ITEM = generate_prose(1000, 30)


def _write_inputs(spark, input_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_removes_low_quality_duplicate_and_contaminated_documents(
    spark, tokenizer, tmp_path
):
    clean = [(i, generate_prose(i, 50 + 100 * i)) for i in range(40)]
    spam = [(100 + i, f"BUY {i} NOW!!! $$$ " * (5 + 9 * i)) for i in range(40)]
    duplicates = [(200, clean[9][1].replace(". ", ".  ")), (201, f"{clean[39][1]} end")]
    contaminated = (
        202,
        generate_prose(99, 200) + BENCHMARK_ITEM + generate_prose(98, 200),
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean[:35] + spam[:35]]
    result_df = corpus_pipeline.run(
        spark,
        _write_inputs(
            spark, tmp_path, [*clean, *spam, *duplicates, contaminated], labels
        ),
    )
    encoded = [
        (doc_id, tokenizer.encode(text).ids, hashlib.sha256(text.encode()))
        for doc_id, text in clean
    ]
    expected = [
        (doc_id, len(ids), ids, digest.hexdigest()) for doc_id, ids, digest in encoded
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows(spark, tmp_path, rows):
    input_dir = _write_inputs(spark, tmp_path, rows, [])
    docs_df = documents(spark, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    after_exact_dedup = set(rows) - {
        (2, ""),
        (None, None),
        (None, generate_prose(5, 80)),
    }
    after_near_dedup = after_exact_dedup - {(3, " \t\r\n")}
    for (_, stage), expected in zip(
        filters,
        [rows, after_exact_dedup, after_near_dedup, after_near_dedup],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert collect_filtered_rows(docs_df) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        encode(spark, docs_df, input_dir).select("doc_id").collect()
    ) == to_sorted_tuples(row[:1] for row in after_near_dedup)
