"""Per-call receipt files in shared storage, which persist each paid call's result until its batch is written to a table.

A retried task reuses the receipts from its previous attempt and makes only the remaining calls. If the whole job
is interrupted, the next run recovers the leftover receipts.
"""

import hashlib
import json
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from ownerline.session import pickle_module_by_value
from ownerline.sources import storage
from ownerline.sources.folders import open_file_system

pickle_module_by_value(__name__)

_RECOVERED_MARKER = "_recovered"


class BatchReceiptLog:
    """Receipt log for one batch, owned by a single task attempt. Opening it fences off earlier attempts."""

    def __init__(self, uri: str, schema: pa.Schema):
        self._file_system, self._folder = open_file_system(uri)
        self._schema = schema
        self._attempt = uuid.uuid4().bytes
        self._file_system.create_dir(self._folder)
        with self._file_system.open_output_stream(f"{self._folder}/_attempt") as file:
            file.write(self._attempt)
        self._earlier = {
            entry.base_name
            for entry in self._file_system.get_file_info(FileSelector(self._folder))
        }

    def require_current(self) -> None:
        """Raise if a later attempt has opened the log."""
        with self._file_system.open_input_file(f"{self._folder}/_attempt") as file:
            if file.read() != self._attempt:
                raise RuntimeError("a later attempt has taken over this batch of calls")

    def settle(self, request: dict, call: Callable[[dict], dict]) -> dict:
        """Return the result recorded by an earlier attempt, or make the call and write a receipt for it."""
        file_name = f"{hashlib.sha256(json.dumps(request, sort_keys=True, default=repr).encode()).hexdigest()}.parquet"
        if file_name in self._earlier:
            with self._file_system.open_input_file(
                f"{self._folder}/{file_name}"
            ) as file:
                return pq.ParquetFile(file).read().to_pylist()[0]
        self.require_current()
        result = call(request)
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        with self._file_system.open_output_stream(temp_path) as file:
            pq.write_table(
                pa.Table.from_pylist([result], self._schema),
                file,
                write_statistics=False,
            )
        self._file_system.move(temp_path, f"{self._folder}/{file_name}")
        return result


class ReceiptStore:
    """A unique subfolder of ``parent_dir`` holding the receipts and shared pause file for a series of batches."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self._folder = (
            f"{storage.qualify_path(spark, parent_dir)}/calls-{uuid.uuid4().hex}"
        )
        self.pause_file = f"{self._folder}/_paused_until"

    def folder_of(self, batch_no: int) -> str:
        return f"{self._folder}/{batch_no}"

    def discard(self, batch_no: int | None = None) -> None:
        """Delete this store's receipts for one batch, or for all batches, once their results are persisted."""
        fs, hadoop_path = storage.resolve_hadoop_path(
            self._spark, self._folder if batch_no is None else self.folder_of(batch_no)
        )
        fs.delete(hadoop_path, True)


def recover_receipts(
    spark: SparkSession,
    parent_dir: str,
    schema: str,
    write_results: Callable[[DataFrame], object],
) -> None:
    """Pass receipts left under ``parent_dir`` by interrupted jobs to ``write_results``, then mark them as recovered.

    ``write_results`` must be idempotent and skip results it already has: a job can stop between the write and cleanup.
    """
    folders = [f"{parent_dir}/{name}" for name in storage.names_in(spark, parent_dir)]
    if pending_folders := [
        folder
        for folder in folders
        if not storage.exists(spark, f"{folder}/{_RECOVERED_MARKER}")
    ]:
        write_results(
            spark.read.schema(schema).parquet(
                *map(storage.literal, pending_folders), recursiveFileLookup=True
            )
        )
        for folder in pending_folders:
            storage.write_small_file(spark, f"{folder}/{_RECOVERED_MARKER}", b"")
