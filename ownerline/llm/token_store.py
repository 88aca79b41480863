"""Compressed token ID storage with random access by document.

Each document's IDs are stored as one zstandard frame. Short frames compress poorly on their own, so all frames share
a dictionary trained on serialized ID arrays. A store is a folder containing:

* ``frames/part-*.zst``: the frames, concatenated in ascending ``doc_id`` order;
* ``index``: Parquet with each document's ``file``, ``offset``, ``length``, ``n_tokens`` and ``start``;
* ``dictionary.zstd``;
* ``manifest.json``: the dictionary's SHA-256 and the token ID dtype. It is written last as the commit marker.

Each task attempt writes a uniquely named file, and only files referenced by the committed index are read. A failed or
retried task therefore leaves at worst an orphaned file.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from ownerline.llm.byte_bpe import ID_TYPE, ByteBpe, read_tokenizer_json
from ownerline.llm.rows import with_partition_offsets
from ownerline.llm.tasks import (
    bounded_slices,
    cache_per_worker,
    sanitize_utf8,
    text_slices,
)
from ownerline.session import get_task_count
from ownerline.sources import storage
from ownerline.sources.folders import open_file_system
from ownerline.sources.scratch import materialize

SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 2048
DICTIONARY_BYTES = 64 << 10

_LEVEL = 3
_TRAINER = {"k": 256, "d": 6, "level": _LEVEL}


def _serialized(
    bpe: ByteBpe, texts: list[str], end_id: int, id_type: str
) -> list[bytes]:
    end_bytes = np.array([end_id], id_type).tobytes()
    return [ids.astype(id_type).tobytes() + end_bytes for ids in bpe.encode_all(texts)]


def _sample_documents(docs: DataFrame, size: int, max_chars: int) -> list[str]:
    """Return prefixes of at most ``size`` documents, sampled by hash so that reruns train the same dictionary."""
    hashed = docs.select(
        xxhash64("doc_id").alias("lot"),
        sanitize_utf8(substring("text", 1, max_chars)).alias("head"),
    )
    sampled = (
        hashed.where(pmod("lot", max(docs.count() // (2 * size), 1)) == 0)
        .orderBy("lot", "head")
        .limit(size)
    )
    return [row.head for row in sampled.collect()]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a compression dictionary, falling back to the raw sample bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(size, samples, **_TRAINER).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _make_frame_writer(
    folder: str,
    dictionary: bytes,
    serialize: Callable[[list[str]], list[bytes]],
    bytes_per_id: int,
):
    """Return a ``mapInArrow`` function that writes a sorted partition to one file and yields its index entries."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        if (first_slice := next(slices, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file_system, base_path = open_file_system(folder)
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.zst"
        written_bytes = 0
        written_ids = 0
        with file_system.open_output_stream(
            f"{base_path}/{file_name}", compression=None
        ) as file:
            for docs in chain([first_slice], slices):
                payloads = serialize(docs["text"].to_pylist())
                frames = list(map(compressor.compress, payloads))
                file.write(b"".join(frames))
                lengths, n_tokens = (
                    np.array(list(map(len, frames))),
                    np.array(list(map(len, payloads))) // bytes_per_id,
                )
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        "part_no": [partition_id] * len(docs),
                        "file": [file_name] * len(docs),
                        "offset": written_bytes + lengths.cumsum() - lengths,
                        "length": lengths,
                        "n_tokens": n_tokens,
                        "start": written_ids + n_tokens.cumsum() - n_tokens,
                    }
                )
                written_bytes, written_ids = (
                    written_bytes + lengths.sum(),
                    written_ids + n_tokens.sum(),
                )

    return write_partition


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_chars: int = SAMPLE_CHARS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the store to a new folder.

    A dictionary only helps near the start of a frame, so it is trained on the first ``sample_chars`` characters of at
    most ``sample_documents`` documents. These limits affect file size but not the token IDs.

    A null or empty text is stored as just ``end_id``, and long texts are never split across frames. Rows with a null
    ``doc_id`` sort last, ties on ``doc_id`` are broken by text hash, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if storage.names_in(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    driver_bpe = ByteBpe(tokenizer_json)
    get_worker_bpe = cache_per_worker(spark, ByteBpe, tokenizer_json)
    id_type = "<u2" if max(len(driver_bpe.token_bytes) - 1, end_id) < 1 << 16 else "<u4"
    samples = _serialized(
        driver_bpe,
        _sample_documents(docs, sample_documents, sample_chars),
        end_id,
        id_type,
    )
    dictionary = _train_dictionary(samples, dictionary_bytes)

    storage.make_folder(spark, f"{folder}/frames")
    writer = _make_frame_writer(
        storage.qualify_path(spark, f"{folder}/frames"),
        dictionary,
        lambda texts: _serialized(get_worker_bpe(), texts, end_id, id_type),
        np.dtype(id_type).itemsize,
    )
    # Duplicate rows are interchangeable; the input partition ID only lets large groups of them span multiple files.
    texts = docs.select(
        "doc_id", sanitize_utf8().alias("text"), spark_partition_id().alias("origin")
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned = texts.withColumn("text_hash", xxhash64("text")).repartitionByRange(
        get_task_count(spark), *sort_keys
    )
    entry_ddl = "part_no bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"
    entries = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        writer, f"doc_id {texts.dtypes[0][1]}, {entry_ddl}"
    )
    index = with_partition_offsets(materialize(entries), col("n_tokens"))
    index.selectExpr(
        "doc_id", "file", "offset", "length", "n_tokens", "part_offset + start AS start"
    ).write.parquet(f"{folder}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
    }
    storage.write_small_file(spark, f"{folder}/dictionary.zstd", dictionary)
    storage.write_small_file(
        spark, f"{folder}/manifest.json", json.dumps(manifest).encode()
    )


def _read_frames(folder: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing adjacent byte ranges into a single read."""
    file_system, base_path = open_file_system(folder)
    locations = zip(
        *[entries[name].to_pylist() for name in ("file", "offset", "length")]
    )
    for file_name, group in groupby(locations, itemgetter(0)):
        byte_ranges = np.array(
            [(offset, offset + length) for _, offset, length in group]
        )
        with file_system.open_input_file(f"{base_path}/{file_name}") as file:
            for adjacent in np.split(
                byte_ranges,
                np.flatnonzero(byte_ranges[1:, 0] != byte_ranges[:-1, 1]) + 1,
            ):
                data = file.read_at(adjacent[-1, 1] - adjacent[0, 0], adjacent[0, 0])
                yield from (
                    data[start:stop]
                    for start, stop in (adjacent - adjacent[0, 0]).tolist()
                )


def read_token_store(
    spark: SparkSession,
    folder: str,
    where: Column | str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (the document's global token offset) and decompressed ``ids``.

    ``where`` filters the index, so only matching frames are read. With ``packed``, ``ids`` is a binary column of
    little-endian 32-bit integers instead of an array. A mismatched dictionary or corrupt frame raises an error.
    """
    manifest = json.loads(storage.read_small_file(spark, f"{folder}/manifest.json"))
    dictionary = storage.read_small_file(spark, f"{folder}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its frames were compressed with"
        )
    frames_folder = storage.qualify_path(spark, f"{folder}/frames")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for row_slice in bounded_slices(
                batch["n_tokens"].to_numpy() * ID_TYPE.itemsize
            ):
                payloads = map(
                    decompressor.decompress,
                    _read_frames(frames_folder, batch[row_slice]),
                )
                arrays = [
                    np.frombuffer(payload, manifest["id_type"]).astype(ID_TYPE)
                    for payload in payloads
                ]
                ids = pa.array(
                    [array.tobytes() for array in arrays] if packed else arrays
                )
                yield batch[row_slice].select(["doc_id", "start"]).append_column(
                    "ids", ids
                )

    index = spark.read.parquet(f"{folder}/index")
    filtered_index = index if where is None else index.where(where)
    # Index entries are much smaller than their frames, so Spark's default partitioning would create too few tasks.
    sorted_index = filtered_index.repartitionByRange(
        get_task_count(spark), "start"
    ).sortWithinPartitions("start")
    ids_type = "binary" if packed else "array<int>"
    return sorted_index.mapInArrow(
        read_partition, f"doc_id {index.dtypes[0][1]}, start bigint, ids {ids_type}"
    )
