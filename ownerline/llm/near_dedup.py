"""Near-duplicate detection using connected components of similar SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from ownerline.llm.pigeonring import Ring, find_hamming_edges
from ownerline.llm.rows import deduplicate_by_row_key, row_key
from ownerline.llm.tasks import map_texts, split_segments
from ownerline.operators.graph.components import connected_components
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import MaterializedTable, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def _shingles(text: str, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield shingles one segment at a time. A non-blank text with fewer than ``shingle_words`` words is one shingle."""
    words, is_short = [], True
    for segment in split_segments(text):
        words += segment.encode().lower().split()
        if len(words) >= shingle_words:
            yield list(
                map(
                    b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
                )
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _simhash(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a bigint: the bits set in over half of the XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_simhash, shingle_words=shingle_words), "bigint", text)


def _compute_simhashes(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            row_key(docs).alias("row_key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _group_by_fingerprint(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component``, ``first_key`` and ``size``.

    Fingerprints are deduplicated before the similarity search.
    """
    groups = MaterializedTable(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(row_key) AS first_key"), expr("count(*) AS size")
        )
    )
    edges = find_hamming_edges(groups.frame, ring, ring.keyed_links(groups.rows))
    components = connected_components(
        materialize(edges.distinct().selectExpr("0 AS layer", "src", "dst"))
    )
    labelled = groups.frame.join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component.

    Null and blank texts have fingerprint zero and are matched like any other; long texts are not truncated. A null
    ``doc_id`` sorts last, and duplicate rows all count. Other columns are ignored, and empty input returns no rows.
    """
    ring = Ring(max_distance)
    fingerprints = _compute_simhashes(docs, shingle_words)
    groups = _group_by_fingerprint(fingerprints, ring)
    components = groups.groupBy("component").agg(
        expr("min(first_key.doc_id) AS component_id"),
        expr("sum(size) AS component_size"),
    )
    component_lookup = splittable_join(
        groups.select("fingerprint", "component"), components, ["component"]
    )
    return splittable_join(fingerprints, component_lookup, ["fingerprint"]).select(
        "row_key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest ``doc_id``, unchanged."""
    ring = Ring(max_distance)
    fingerprints = _compute_simhashes(docs, shingle_words)
    first_keys = (
        _group_by_fingerprint(fingerprints, ring)
        .groupBy("component")
        .agg(expr("min(first_key) AS row_key"))
    )
    key_counts = fingerprints.groupBy("row_key").agg(expr("count(*) AS copies"))
    keys = key_counts.join(first_keys, "row_key", "left").withColumn(
        "kept", col("component").isNotNull()
    )
    return deduplicate_by_row_key(docs, keys)
