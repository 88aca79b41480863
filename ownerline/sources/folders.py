"""Read and write folders of many small files as DataFrames.

Spark's built-in file sources are unsuitable here: they treat a ``*`` in a company ID as a glob, hide names that start
with an underscore, skip empty files, and cannot control output file names.

Any string is a valid file name and is stored unchanged where the file system allows. Slashes and NULs are
percent-encoded, as is any percent sign that could be mistaken for such an escape. Names over the length limit are
split across subfolders ending in ``%+``. Reading a folder reverses both transformations.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    replace,
    when,
)
from pyspark.sql.types import StringType

from ownerline.operators.skew import of_unknown_size
from ownerline.session import pickle_module_by_value, get_task_count
from ownerline.sources import storage

pickle_module_by_value(__name__)

_FILES_PER_BATCH = 32
_NAMES_PER_PAGE = 10_000
_MAX_NAME_BYTES = 255
_CONTINUATION_SUFFIX = "%+"
_FILE_METADATA_TYPE = pa.struct({"modified_at": pa.timestamp("us"), "size": pa.int64()})
_FILE_METADATA_DDL = "struct<modified_at: timestamp_ntz, size: bigint>"
_LISTING_SCHEMA = pa.schema(
    {"turn": pa.int64(), "stored_as": pa.string(), "facts": _FILE_METADATA_TYPE}
)


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path, treating every character of the path literally."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    return scheme, authority, path


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it."""
    scheme, authority, path = _split_uri(uri)
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


class FileSystemClient:
    """Client for accessing files by URI within a task. Caches one connection per file system."""

    def __init__(self):
        self._connected = cache(open_file_system)

    def _find(self, uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path = _split_uri(uri)
        file_system, root = self._connected(f"{scheme}://{authority}/")
        return file_system, root + path

    def open(self, uri: str) -> pa.NativeFile:
        file_system, path = self._find(uri)
        return file_system.open_input_file(path)

    def create(self, uri: str) -> pa.NativeFile:
        """Open a new file for writing without compression, regardless of its extension."""
        file_system, path = self._find(uri)
        file_system.create_dir(path.rpartition("/")[0])
        return file_system.open_output_stream(path, compression=None)

    def describe(self, uri: str) -> FileInfo:
        file_system, path = self._find(uri)
        return file_system.get_file_info(path)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, yielding each as soon as it reaches ``target_size``."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_fn(batch)
        if size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_stored_path(name: str) -> str:
    """Encode a file name as a storage path relative to its folder."""
    rest = re.sub("[/\0]|%(?=2F|00|25)", lambda match: f"%{ord(match[0]):02X}", name)
    folders = ""
    while len(rest.encode()) > _MAX_NAME_BYTES:
        segment = rest.encode()[: _MAX_NAME_BYTES - len(_CONTINUATION_SUFFIX)].decode(
            errors="ignore"
        )
        rest = rest[len(segment) :]
        folders = f"{folders}{segment}{_CONTINUATION_SUFFIX}/"
    return folders + rest


def _get_file_metadata(info: FileInfo) -> tuple[int, int] | None:
    return (info.mtime_ns // 1000, info.size) if info.is_file else None


def _iter_entries(
    file_system: FileSystem, folder: str
) -> Iterator[tuple[str, bool, tuple | None]]:
    """Yield ``(name, is_file, metadata)`` per entry, with the modification time and size if the listing provides them.

    Local listings are streamed without per-file stat calls. Arrow can only list other file systems all at once.
    """
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_file(), None) for entry in entries)
    else:
        file_infos = file_system.get_file_info(FileSelector(folder))
        yield from (
            (entry.base_name, entry.is_file, _get_file_metadata(entry))
            for entry in file_infos
        )


def _iter_stored_files(
    file_system: FileSystem, folder: str, prefix: str = ""
) -> Iterator[tuple[str, tuple | None]]:
    for name, is_file, metadata in _iter_entries(file_system, f"{folder}/{prefix}"):
        if is_file:
            yield prefix + name, metadata
        elif name.endswith(_CONTINUATION_SUFFIX):
            yield from _iter_stored_files(file_system, folder, f"{prefix}{name}/")


def _list_from_folder(spark: SparkSession, uri: str) -> DataFrame:
    """List a folder's files page by page in a single task, then distribute them round-robin across partitions."""

    def list_pages(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (index, *file)
            for index, file in enumerate(_iter_stored_files(*open_file_system(uri)))
        )
        while page := list(islice(rows, _NAMES_PER_PAGE)):
            yield pa.record_batch(list(zip(*page)), _LISTING_SCHEMA)

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_pages, f"turn bigint, stored_as string, facts {_FILE_METADATA_DDL}"
    )
    return files_df.repartitionById(
        get_task_count(spark), expr(f"int(turn % {get_task_count(spark)})")
    )


def _list_from_inventory(inventory_df: DataFrame) -> DataFrame:
    """Return the inventory's distinct top-level files, including long names split across continuation folders."""
    paths_df = inventory_df.select(col("file_name").alias("stored_as"))
    top_level_df = paths_df.where(
        col("stored_as").rlike(
            rf"\A(?:[^/]*{re.escape(_CONTINUATION_SUFFIX)}/)*[^/]+\z"
        )
    )
    distinct_df = top_level_df.repartition(
        get_task_count(inventory_df.sparkSession), "stored_as"
    ).distinct()
    return distinct_df.withColumn("facts", lit(None).cast(_FILE_METADATA_DDL))


def repartition_file_parts(parts_df: DataFrame, part_no: str) -> DataFrame:
    """Repartition file parts so that consecutive parts of the same ``location`` go to different tasks."""
    num_tasks = get_task_count(parts_df.sparkSession)
    return parts_df.repartitionById(
        num_tasks, expr(f"int(pmod(bigint(hash(location)) + {part_no}, {num_tasks}))")
    )


def list_files(
    spark: SparkSession, path: str, inventory_df: DataFrame | None = None
) -> DataFrame:
    """Return ``location``, ``file_name``, ``modified_at`` (UTC) and ``size`` for a file or each file in a folder.

    File names are distributed across tasks first. Each task then fetches the metadata for its own files, and only if
    those columns are used.

    Passing ``inventory_df``, such as an object store inventory report, skips the folder listing. Its ``file_name``
    column holds paths relative to the folder. Files deleted since the inventory was taken are excluded, and files
    added since are not discovered.
    """
    folder = storage.qualify_path(spark, path)
    if inventory_df is not None:
        files_df = _list_from_inventory(inventory_df)
    elif storage.is_folder(spark, path):
        files_df = _list_from_folder(spark, folder)
    elif storage.exists(spark, path):
        folder, _, name = folder.rpartition("/")
        file_columns = {
            "stored_as": lit(name),
            "facts": lit(None).cast(_FILE_METADATA_DDL),
        }
        files_df = spark.range(1, numPartitions=1).withColumns(file_columns)
    else:
        raise FileNotFoundError(f"{path} does not exist")

    def fetch_metadata(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = FileSystemClient()
        for uris in (batch.to_pylist() for batch in batches):
            yield pa.array(
                [uri and _get_file_metadata(client.describe(uri)) for uri in uris],
                _FILE_METADATA_TYPE,
            )

    # Files can change, and marking the UDF nondeterministic stops the optimizer from pushing it into the listing task.
    metadata_udf = arrow_udf(fetch_metadata, _FILE_METADATA_DDL).asNondeterministic()
    location = concat(lit(f"{folder}/"), "stored_as")
    name = col("stored_as")
    for escape, character in (
        (f"{_CONTINUATION_SUFFIX}/", ""),
        ("%2F", "/"),
        ("%00", "\0"),
        ("%25", "%"),
    ):
        name = replace(name, lit(escape), lit(character))
    metadata = coalesce("facts", metadata_udf(when(col("facts").isNull(), location)))
    metadata_df = files_df.select(
        location.alias("location"), name.alias("file_name"), metadata.alias("facts")
    )
    existing_df = (
        metadata_df
        if inventory_df is None
        else metadata_df.where("facts.size IS NOT NULL")
    )
    return existing_df.select("location", "file_name", "facts.*")


def with_contents(files_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and ``content`` per file. Files are opened only if ``content`` is used."""

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = FileSystemClient()

        def read_text(uri: str) -> str:
            with client.open(uri) as file:
                return file.read().decode("utf-8", errors="replace")

        # Spark sizes input batches by their short paths, so return the much larger contents in smaller batches.
        for uris in batches:
            for start in range(0, len(uris), _FILES_PER_BATCH):
                yield pa.array(
                    map(read_text, uris.slice(start, _FILES_PER_BATCH).to_pylist()),
                    pa.string(),
                )

    content = arrow_udf(read_contents, StringType())("location")
    return of_unknown_size(
        files_df.select("file_name", "modified_at", content.alias("content"))
    )


def read_folder(
    spark: SparkSession, folder: str, inventory_df: DataFrame | None = None
) -> DataFrame:
    """Read ``file_name``, ``modified_at`` and ``content`` for each file. See ``list_files`` for ``inventory_df``."""
    return with_contents(list_files(spark, folder, inventory_df))


def write_folder(chunks_df: DataFrame, folder: str, header: str = "") -> int:
    """Write each ``file_name`` as the header plus its ``text`` chunks in ``position`` order, and return the file count.

    Chunks are streamed, so file size is not limited by memory. Each file is written to a temporary path and renamed
    once complete, overwriting only an existing file of the same name. Task retries are idempotent.
    """
    spark = chunks_df.sparkSession
    storage.make_folder(spark, folder)
    uri = storage.qualify_path(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, output_dir = open_file_system(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["text"].to_pylist())
        )
        # Creating a file locks its directory, so each task uses its own staging directory to avoid lock contention.
        staging_dir = f"{output_dir}/.{uuid.uuid4().hex}.unfinished"
        file_system.create_dir(staging_dir)
        file_count = 0
        for name, chunks in groupby(rows, itemgetter(0)):
            temp_path = f"{staging_dir}/{file_count}"
            with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as file:
                file.write(header.encode())
                file.writelines(text.encode() for _, text in chunks)
            if "/" in (path := _to_stored_path(name)):
                file_system.create_dir(f"{output_dir}/{path.rpartition('/')[0]}")
            file_system.move(temp_path, f"{output_dir}/{path}")
            file_count += 1
        file_system.delete_dir(staging_dir)
        yield pa.record_batch({"files": [file_count]})

    sorted_df = chunks_df.repartition(
        get_task_count(spark), "file_name"
    ).sortWithinPartitions("file_name", "position")
    return (
        sorted_df.select("file_name", "text")
        .mapInArrow(write_files, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
