"""Exact substring deduplication across a corpus, using suffix arrays that each fit in a single task.

1. Each window of ``min_bytes`` selects a content-defined *anchor* (a minimizer), so identical windows select the same
   anchor at the same offset. Consecutive windows with the same anchor form a *fragment*.
2. Spark counts the anchors. A unique anchor cannot be in a repeated window, so its text is never extracted. Identical
   fragments are deduplicated by 128-bit digest into one row with a count before any of their text is shuffled.
3. The remaining fragments are partitioned by anchor. Each task builds a suffix array over a few megabytes at a time,
   and windows that match an adjacent entry are marked as repeated.
4. A skewed anchor with too many distinct fragments, such as at the boundary of a licence text, is not sent to one task.
   Its fragments are processed recursively with longer anchors. A full-window anchor has only one distinct fragment.

The same algorithm finds repeated word passages, using a 64-bit digest of each word in place of a byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ownerline.llm.rows import row_key, sifted
from ownerline.llm.suffix_array import flag_repeated_starts
from ownerline.llm.tasks import (
    SLICE_BYTES,
    map_texts,
    sanitize_utf8,
    split_segments,
    small_batches,
    text_slices,
)
from ownerline.operators.skew import prevent_broadcast, splittable_join
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

MIN_BYTES = 400
PASSAGE_WORDS = 50
CROWD = 1000

_BLOCK_BYTES = 64
_BLOCK_WORDS = 32
_WORD_BYTES = 8
_WINDOWS_AT_ONCE = 1 << 16
_BYTES_PER_TASK = 32 << 20
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = pa.schema(
    {
        "anchor": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int32(),
        "size": pa.int32(),
        "lead": pa.int32(),
        "laps": pa.int32(),
    }
)


def _word_digests(text: str) -> bytes:
    return b"".join(
        b"".join(map(xxhash.xxh3_64_digest, segment.encode().split()))
        for segment in split_segments(text)
    )


@dataclass(frozen=True)
class _Cutting:
    """Splits texts into fragments and searches each anchor's fragments for repeated windows.

    Lengths and offsets are in units of ``unit_bytes``: single bytes or word digests. If ``digests_words`` is set, the
    input bodies are strings, and their words are hashed in the tasks that read them.
    """

    length: int
    anchor_length: int
    unit_bytes: int = 1
    digests_words: bool = False

    def finer(self) -> "_Cutting":
        return replace(
            self,
            anchor_length=self.length - (self.length - self.anchor_length) // 20,
            digests_words=False,
        )

    def _anchors(self, padded: bytes, first: int, num_windows: int) -> np.ndarray:
        """Return each consecutive window's anchor: the leftmost position whose next eight bytes hash lowest."""
        num_candidates = self.length - self.anchor_length + 1
        unit = self.unit_bytes
        ngrams = np.ndarray(
            num_windows + num_candidates - 1, "<u8", padded, first * unit, (unit,)
        )
        unused_bits = np.uint64(8 * max(8 - self.anchor_length * unit, 0))
        hashes = ((ngrams << unused_bits) ^ _MIXER) * _MIXER
        minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        span = 1
        while step := min(span, num_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima.astype(np.uint32).astype(np.int64) + first

    def _fragments(self, bodies: list[bytes]) -> Iterator[tuple[np.ndarray, list]]:
        """Yield the fragments' row indices and ``_PLACE`` columns. ``lead`` is the anchor's offset in the fragment.

        Periodic text yields runs of identical fragments. Each run is one record, with its run length in ``laps``.
        """
        padded = b"".join([*bodies, bytes(8)])
        unit = self.unit_bytes
        offsets = np.cumsum([0, *map(len, bodies)]) // unit
        anchor_bytes = self.anchor_length * unit
        edges = np.column_stack(
            [offsets[:-1], np.maximum(offsets[1:] - self.length + 1, offsets[:-1])]
        ).ravel()
        num_windows = offsets[-1] - self.length + 1
        for first in range(0, num_windows, _WINDOWS_AT_ONCE):
            last = min(first + _WINDOWS_AT_ONCE, num_windows)
            anchors = self._anchors(padded, first, last - first)
            splits = np.union1d(
                np.flatnonzero(anchors[1:] != anchors[:-1]) + first + 1,
                edges.clip(first, last),
            )
            edge_indices = np.searchsorted(edges, splits[:-1], "right")
            within_text = edge_indices % 2 == 1
            starts = splits[:-1][within_text]
            stops = splits[1:][within_text] + self.length - 1
            if not len(starts):
                continue
            rows, bounds = edge_indices[within_text] // 2, zip(
                (starts * unit).tolist(), (stops * unit).tolist()
            )
            digests = np.array(
                [xxhash.xxh3_128_digest(padded[start:stop]) for start, stop in bounds],
                object,
            )
            run_starts = np.flatnonzero(
                np.append(True, (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1]))
            )
            run_lengths, rows, starts, sizes = (
                np.diff(run_starts, append=len(rows)),
                rows[run_starts],
                starts[run_starts],
                (stops - starts)[run_starts],
            )
            anchor_starts = anchors[starts - first]
            keys = [
                xxhash.xxh3_64_intdigest(padded[pos : pos + anchor_bytes]) >> 1
                for pos in (anchor_starts * unit).tolist()
            ]
            yield rows, [
                keys,
                digests[run_starts],
                starts - offsets[rows],
                sizes,
                anchor_starts - starts,
                run_lengths,
            ]

    def places(self, texts: DataFrame) -> DataFrame:
        """Return the location of each fragment in the texts, without its content."""

        def locate_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows] for batch in batches for rows in text_slices(batch["body"])
            ):
                bodies = chunk["body"].to_pylist()
                for rows, columns in self._fragments(
                    [*map(_word_digests, bodies)] if self.digests_words else bodies
                ):
                    sources = chunk.select(["text_key", "copies"]).take(rows)
                    locations = pa.record_batch(columns, _PLACE)
                    yield pa.record_batch(
                        sources.columns + locations.columns,
                        sources.column_names + _PLACE.names,
                    )
            pa.default_memory_pool().release_unused()

        columns_ddl = "copies bigint, anchor bigint, digest binary, start int, size int, lead int, laps int"
        schema = f"text_key {texts.schema['text_key'].dataType.simpleString()}, {columns_ddl}"
        return texts.mapInArrow(locate_fragments, schema).withColumn(
            "copies", expr("copies * laps")
        )

    def _search(self, fragments: list[dict]) -> pa.RecordBatch:
        """Find the runs of repeated windows in each fragment, using one suffix array over all the fragments.

        Fragments are padded to align their anchors with block boundaries. Those with multiple copies are added twice.
        """
        unit = self.unit_bytes
        width = min(_BLOCK_BYTES if unit == 1 else _BLOCK_WORDS, self.length)
        data = bytearray()
        is_start = bytearray()
        offsets = []
        for fragment in fragments + [
            fragment for fragment in fragments if fragment["copies"] > 1
        ]:
            data += bytes(
                unit * (-(len(data) // unit + fragment["lead"] + 1) % width + 1)
            )
            offsets.append(len(data) // unit)
            is_start += bytes(offsets[-1] - len(is_start)) + b"\1" * (
                len(fragment["body"]) // unit - self.length + 1
            )
            data += fragment["body"]
        data = np.frombuffer(
            data.ljust(len(data) + -len(data) % (width * unit)), f"u{unit}"
        )
        size = len(data)
        is_start = np.frombuffer(is_start.ljust(len(data), b"\0"), bool)
        is_repeated = flag_repeated_starts(data, is_start, self.length, width)[
            : [*offsets, size][len(fragments)]
        ]
        first, stop = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        fragment_ids = np.searchsorted(offsets, first, "right") - 1
        digests = pa.array([fragment["digest"] for fragment in fragments])
        bases = np.array(offsets)[fragment_ids]
        return pa.record_batch(
            {
                "digest": digests.take(fragment_ids),
                "first": first - bases,
                "stop": stop - bases,
            }
        )

    def search(self, fragments: DataFrame, tasks: int) -> DataFrame:
        """Return the fragment ``digest`` and relative ``first`` and ``stop`` offsets per run of repeated windows."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for part in text_slices(batch["body"])
                for row in batch[part].to_pylist()
            )
            buffer, buffered_bytes = [], 0
            for _, anchor_group in groupby(rows, itemgetter("anchor")):
                for fragment in anchor_group:
                    buffer.append(fragment)
                    buffered_bytes += len(fragment["body"]) * fragment["copies"]
                if buffered_bytes >= SLICE_BYTES:
                    yield self._search(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield self._search(buffer)
            pa.default_memory_pool().release_unused()

        partitioned = fragments.repartition(tasks, "anchor").sortWithinPartitions(
            "anchor"
        )
        return partitioned.mapInArrow(
            search_partition, "digest binary, first bigint, stop bigint"
        )


def _find_shared_fragments(texts: DataFrame, fragmenter: _Cutting) -> DataFrame:
    """Return the locations of fragments whose anchor occurs more than once."""
    locations = MaterializedTable(fragmenter.places(texts))
    repeated_anchors = (
        locations.frame.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    shared = materialize(
        splittable_join(
            locations.frame, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
    )
    locations.discard()
    return shared


def _find_repeated_windows(
    texts: DataFrame, fragmenter: _Cutting, crowd: int
) -> DataFrame:
    """Return ``text_key`` and the ``first`` and ``stop`` offsets of each disjoint run of repeated window starts.

    ``texts`` must have ``text_key``, ``body`` and ``copies``, the number of occurrences that the row represents.
    """
    locations = _find_shared_fragments(texts, fragmenter)
    unit = fragmenter.unit_bytes
    distinct_fragments = locations.groupBy("anchor", "digest").agg(
        expr("least(sum(copies), 2) AS copies"),
        expr("min(struct(text_key, start, size, lead)) AS source"),
    )
    can_split = fragmenter.anchor_length < fragmenter.length
    skewed_anchors = (
        distinct_fragments.groupBy("anchor")
        .count()
        .where(lit(can_split) & (col("count") > crowd))
    )
    flagged = splittable_join(
        distinct_fragments, skewed_anchors, ["anchor"], "left"
    ).selectExpr(
        "anchor", "digest", "copies", "source.*", "count IS NOT NULL AS is_crowded"
    )
    candidates = MaterializedTable(
        flagged,
        crowded="count_if(is_crowded)",
        size=f"coalesce(sum(size * copies), 0) * {unit}",
        texts="approx_count_distinct(xxhash64(text_key))",
    )
    source_keys = candidates.frame.select("text_key")
    sources, _ = sifted(
        texts.drop("copies"), col("text_key"), source_keys, candidates.measured["texts"]
    )
    if fragmenter.digests_words:
        sources = sources.withColumn("body", map_texts(_word_digests, "binary", "body"))
    fragments = (
        prevent_broadcast(sources)
        .join(candidates.frame, "text_key")
        .selectExpr(
            "anchor",
            "digest",
            "copies",
            "lead",
            "is_crowded",
            f"substr(body, start * {unit} + 1, size * {unit}) AS body",
        )
    )

    tasks = max(
        get_task_count(texts.sparkSession),
        candidates.measured["size"] // _BYTES_PER_TASK,
    )
    if candidates.measured["crowded"]:
        fragments = materialize(fragments)
    matches = fragmenter.search(fragments.where("NOT is_crowded"), tasks)
    if candidates.measured["crowded"]:
        skewed_texts = fragments.where("is_crowded").selectExpr(
            "digest AS text_key", "body", "copies"
        )
        matches = matches.union(
            _find_repeated_windows(
                skewed_texts.repartition(tasks, "text_key"), fragmenter.finer(), crowd
            )
        )

    run_extension = f"(laps - 1L) * (size - {fragmenter.length - 1})"
    return splittable_join(locations, matches, ["digest"]).selectExpr(
        "text_key", "start + first AS first", f"start + stop + {run_extension} AS stop"
    )


# Runs of window starts are disjoint, so the ranges they cover are sorted by both start and end.
_SPANS = """
    zip_with(
        filter(covered, (range, i) -> i = 0 OR range.start > covered[i - 1].end),
        filter(covered, (range, i) -> i = size(covered) - 1 OR range.end < covered[i + 1].start),
        (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))
"""
# Spark copies a binary column on every access. Wrapping it in a single-element array avoids the copies.
_KEPT = """
    transform(array(body), whole -> binary(array_join(
        zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(whole))),
            (start, end) -> string(substring(whole, int(start + 1), int(end - start)))),
        '')))[0]
"""


def _merge_covered_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge runs of windows of the given ``length`` into maximal ``spans`` for each ``text_key``."""
    covered = windows.groupBy("text_key").agg(
        expr(
            f"sort_array(collect_set(struct(first AS start, stop + {length - 1} AS end))) AS covered"
        )
    )
    return covered.selectExpr("text_key", f"{_SPANS} AS spans")


def _find_repeated_passages(docs: DataFrame, words: int, crowd: int) -> DataFrame:
    """Return ``text_key`` and ``passages`` for texts containing a repeated sequence of at least ``words`` words."""
    texts = docs.select(
        row_key(docs).alias("text_key"),
        sanitize_utf8(docs["text"]).alias("body"),
        expr("1L AS copies"),
    )
    fragmenter = _Cutting(
        words, anchor_length=-(-words // 4), unit_bytes=_WORD_BYTES, digests_words=True
    )
    return _merge_covered_spans(
        _find_repeated_windows(texts, fragmenter, crowd), words
    ).withColumnRenamed("spans", "passages")


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd: int = CROWD,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` bytes and their decoded ``text`` per input row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same document
    or another. All occurrences are removed, including the first; they may overlap but never cross documents. Spans are
    maximal, end-exclusive byte ranges. If a span splits a character, ``text`` contains a replacement character.
    ``crowd`` limits the number of fragments per anchor in a task and does not affect the result.

    A repeated passage of many short words is kept if it is under ``min_bytes``. ``passage_words`` enables a second,
    report-only search that adds ``passages``: maximal, zero-based, end-exclusive ranges of word indices covered by
    repeated sequences of that many words. Words are split on any ASCII whitespace.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are searched in
    full, across multiple tasks. Duplicate rows count as occurrences, and rows with null or duplicate IDs each get their
    own result. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    body = coalesce(docs["text"], lit("")).cast("binary")
    texts = docs.select(row_key(docs).alias("text_key"), body.alias("body"))
    fragmenter = _Cutting(min_bytes, anchor_length=-(-min_bytes // 4))
    with small_batches(docs.sparkSession):
        windows = _find_repeated_windows(
            texts.selectExpr("*", "1L AS copies"), fragmenter, crowd
        )
        spans = MaterializedTable(_merge_covered_spans(windows, min_bytes))
        if passage_words:
            spans = MaterializedTable(
                spans.frame.join(
                    _find_repeated_passages(docs, passage_words, crowd),
                    "text_key",
                    "full",
                )
            )
    range_cols = spans.frame.drop("text_key").columns
    candidates, unmatched = sifted(
        texts, col("text_key"), spans.frame.select("text_key"), spans.rows
    )
    return (
        candidates.join(prevent_broadcast(spans.frame), "text_key", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumns({name: expr(f"coalesce({name}, array())") for name in range_cols})
        .selectExpr(
            "text_key.doc_id",
            "bigint(length(body)) AS n_bytes",
            *range_cols,
            f"{_KEPT} AS kept",
        )
        .selectExpr("*", "make_valid_utf8(string(kept)) AS text")
    )
