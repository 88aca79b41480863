"""Decompression of input files, with the codec detected from the file extension.

Compressed files are read sequentially and cannot be split. A single task streams each one into an uncompressed copy
in shared scratch storage, which is then split across tasks like any other file.
"""

import bz2
import gzip
import lzma
import shutil
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from ownerline.session import pickle_module_by_value
from ownerline.sources import storage
from ownerline.sources.folders import FileSystemClient
from ownerline.sources.scratch import new_scratch_path

pickle_module_by_value(__name__)

_COPY_BUFFER_BYTES = 1 << 20


def _open_single_zip_member(file: pa.NativeFile) -> BinaryIO:
    """Open the only file in a ZIP archive, ignoring macOS resource forks."""
    archive = zipfile.ZipFile(file)
    names = [
        name
        for name in archive.namelist()
        if not name.endswith("/") and not name.startswith("__MACOSX/")
    ]
    if len(names) != 1:
        raise ValueError(f"it holds {len(names)} files instead of one")
    return archive.open(names[0])


_OPENERS = {
    "bz2": bz2.open,
    "gz": gzip.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
    "zst": lambda file: pa.CompressedInputStream(file, "zstd"),
}
COMPRESSED_SUFFIX = rf"\.(?i:{'|'.join(_OPENERS)})"


def _decompress_file(
    client: FileSystemClient, location: str, output_dir: str
) -> tuple[str, int]:
    """Decompress a file and return the location and size of the copy.

    Each attempt writes to a unique path, so readers never see a partial copy.
    """
    name = location.rpartition("/")[2]
    output_path = f"{output_dir}/{uuid.uuid4().hex}/{name}"
    opener = _OPENERS[name.rpartition(".")[2].lower()]
    with client.open(location) as file, client.create(output_path) as target:
        try:
            with opener(file) as decompressed:
                shutil.copyfileobj(decompressed, target, _COPY_BUFFER_BYTES)
        except Exception as exc:
            raise ValueError(f"{location} cannot be unpacked: {exc}") from exc
        return output_path, target.tell()


def unpacked(files_df: DataFrame) -> DataFrame:
    """Decompress the compressed files in a listing, replacing their ``location`` and ``size`` with those of the copies.

    Every evaluation of the result creates new copies, so read it only once. The copies last until the application ends.
    """
    scratch_dir = storage.qualify_path(
        files_df.sparkSession, new_scratch_path(files_df.sparkSession, "unpacked")
    )

    def decompress_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = FileSystemClient()
        result_type = pa.struct({"location": pa.string(), "size": pa.int64()})
        for uris in (batch.to_pylist() for batch in batches):
            yield pa.array(
                [uri and _decompress_file(client, uri, scratch_dir) for uri in uris],
                result_type,
            )

    decompress_udf = arrow_udf(
        decompress_files, "location string, size bigint"
    ).asNondeterministic()
    is_compressed = col("location").rlike(rf"{COMPRESSED_SUFFIX}\z")
    copied_df = files_df.withColumn(
        "copy", decompress_udf(when(is_compressed, col("location")))
    )
    return copied_df.withColumns(
        {name: coalesce(f"copy.{name}", name) for name in ("location", "size")}
    ).drop("copy")
