"""Verify that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from ownerline.llm import token_store
from ownerline.llm.byte_bpe import resolve_tokenizer_path
from ownerline.llm.exact_dedup import drop_exact_duplicates
from ownerline.llm.sharding import assign_shards
from tests.llm.corpus import documents, generate_prose
from tests.support import collect_tuples

ROWS = [(doc_id, generate_prose(doc_id % 90, 20)) for doc_id in range(120)]


@pytest.fixture
def docs(spark, settings):
    df = documents(spark, ROWS).select("doc_id", "text").repartition(2)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    return df


def test_token_store_ignores_files_from_failed_attempts(
    spark, docs, tokenizer, tmp_path, monkeypatch
):
    original_serialize = token_store._serialized
    attempts = []

    def fail_once(*args):
        if task_context := TaskContext.get():
            attempts.append(task_context.attemptNumber())
        if attempts == [0, 0]:
            raise RuntimeError("stopped on purpose")
        return original_serialize(*args)

    monkeypatch.setattr(token_store, "_serialized", fail_once)
    token_store.write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(), end_id=2
    )
    stored = collect_tuples(
        token_store.read_token_store(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert stored == [
        (doc_id, [*tokenizer.encode(text).ids, 2]) for doc_id, text in ROWS
    ]
    indexed_file_count = (
        spark.read.parquet(f"{tmp_path}/index").select("file").distinct().count()
    )
    assert indexed_file_count < len(list(tmp_path.glob("frames/*.zst")))


def test_sharding_and_dedup_are_unaffected_by_task_retries(docs):
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped on purpose")
            yield batch

    flaky_df = docs.mapInArrow(fail_once, docs.schema)
    assert collect_tuples(assign_shards(flaky_df, 5)) == collect_tuples(
        assign_shards(docs, 5)
    )
    assert collect_tuples(drop_exact_duplicates(flaky_df)) == ROWS[:90]
