"""Versioned exports, published atomically with a marker file so no data is moved and readers never see partial output.

An export is a folder of versions (``v000000001-<id>`` and so on), each a folder of part files. A version is published
once an empty marker file with its name exists in the ``_published`` subfolder, and the last name there is the current
version. Creating an empty file is atomic on every file system, including object stores.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ownerline.sources import storage

log = logging.getLogger(__name__)

_POINTER_FOLDER = "_published"
_VERSION_PATTERN = re.compile(r"v(?P<number>\d{9})-[0-9a-f]+")


def list_export_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the folders of all published versions, oldest first. Any other version under the path is incomplete."""
    names = (
        storage.names_in(spark, f"{path}/{_POINTER_FOLDER}")
        if storage.is_folder(spark, path)
        else []
    )
    return [
        f"{path.rstrip('/')}/{name}"
        for name in names
        if _VERSION_PATTERN.fullmatch(name)
    ]


def resolve_current_export(spark: SparkSession, path: str) -> str:
    """Return the current version's folder, or ``path`` itself if it has no versions (e.g. a plain file)."""
    return [path, *list_export_versions(spark, path)][-1]


@contextmanager
def new_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the output folder for a new version, and publish it when the block completes successfully.

    Until then, or if the job fails, readers see the previous version. That version is never modified or deleted, so
    in-progress reads can finish. Raises ``FileExistsError`` if the path contains anything other than an export.
    """
    for name in storage.names_in(spark, path):
        if not (
            _VERSION_PATTERN.fullmatch(name)
            or name.startswith((_POINTER_FOLDER, "part-", "_SUCCESS"))
        ):
            raise FileExistsError(
                f"{path} holds {name!r}, which no export wrote; choose another output path"
            )
    numbers = [
        int(_VERSION_PATTERN.fullmatch(folder.rpartition("/")[2])["number"])
        for folder in list_export_versions(spark, path)
    ]
    path, version = (
        path.rstrip("/"),
        f"v{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:12]}",
    )
    yield f"{path}/{version}"
    storage.write_small_file(spark, f"{path}/{_POINTER_FOLDER}/{version}", b"")
    log.info("published %s/%s", path, version)
