"""BPE encoding that encodes repeated passages once and reuses their token IDs across documents.

Content-defined chunking with a rolling hash splits a shared passage into the same chunks regardless of its position.
Spark counts chunks by digest across the corpus and encodes each shared chunk in a single task. Each document is then
assembled from those token IDs and the IDs of its unshared spans. Since a chunk boundary may fall inside a token, an
expanding window around each boundary is re-encoded until it matches the existing IDs on both sides.

The encoded chunks are stored in a regular table and joined to the documents that contain them. Documents without
shared chunks are encoded without a shuffle.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline

from ownerline.llm.byte_bpe import ID_TYPE, WORD_START, ByteBpe, read_tokenizer_json
from ownerline.llm.rows import row_key, sifted
from ownerline.llm.tasks import (
    SEGMENT_CHARS,
    bounded_slices,
    cache_per_worker,
    map_texts,
    sanitize_utf8,
    text_slices,
)
from ownerline.operators.skew import prevent_broadcast, splittable_join
from ownerline.sources.scratch import MaterializedTable, materialize

CHUNK_CHARS = 512

_CHUNK_SPANS_SCHEMA = "array<struct<digest: binary, start: int, end: int>>"
_HASH_WINDOW = 16
_HASH_MULTIPLIER = 0x9E3779B1
_SPACE_AFTER_VISIBLE = re.compile(r"\S ")
# Use a smaller per-worker word cache than usual to leave executor memory for the joins.
_WORD_CACHE_SIZE = 150_000


def _candidate_boundaries(text: str, spacing: int) -> Iterator[int]:
    """Yield offsets, about ``spacing`` apart, where the rolling hash of the preceding window is below a threshold."""
    for start in range(0, len(text) - _HASH_WINDOW, SEGMENT_CHARS):
        segment = text[start : start + SEGMENT_CHARS + _HASH_WINDOW - 1]
        hashes = np.frombuffer(segment.encode("utf-32-le"), np.uint32) * np.uint32(
            _HASH_MULTIPLIER
        )
        width = 1
        while width < _HASH_WINDOW:
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_MULTIPLIER, width, 1 << 32))
                + hashes[width:]
            )
            width = 2 * width
        yield from (
            np.flatnonzero(hashes < (1 << 32) // spacing) + start + _HASH_WINDOW
        ).tolist()


def content_defined_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks averaging ``chunk_chars``; all but the last are at least a quarter of that size."""
    start, min_chars = 0, chunk_chars // 4
    for boundary in _candidate_boundaries(text, chunk_chars - min_chars):
        if boundary - start >= min_chars:
            yield text[start:boundary]
            start = boundary
    if start < len(text):
        yield text[start:]


def chunk_digest(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.encode())


def chunk_places(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> list[tuple[bytes, int, int]]:
    """Return the digest, start and end of each reusable chunk.

    Chunks that lie within a single word are skipped because boundary repair would re-encode them entirely.
    """
    chunks = list(content_defined_chunks(text, chunk_chars))
    with_ends = zip(chunks, accumulate(map(len, chunks)))
    return [
        (chunk_digest(chunk), end - len(chunk), end)
        for chunk, end in with_ends
        if WORD_START.search(chunk)
    ]


def find_repeated_chunks(texts: DataFrame, chunk_chars: int) -> MaterializedTable:
    """Return ``row_key``, ``digest``, ``start`` and ``end`` for every occurrence of a repeated chunk."""
    spans_col = map_texts(
        partial(chunk_places, chunk_chars=chunk_chars), _CHUNK_SPANS_SCHEMA, "text"
    )
    spans = MaterializedTable(texts.select("row_key", inline(spans_col)))
    repeated_digests = (
        spans.frame.groupBy("digest").count().where("count > 1").select("digest")
    )
    shared_spans = MaterializedTable(
        splittable_join(spans.frame, repeated_digests, ["digest"], "left_semi")
    )
    spans.discard()
    return shared_spans


def _with_chunks(texts: DataFrame, spans: DataFrame, value_col: str) -> DataFrame:
    """Add ``chunks``, a sorted array of (start, end, ``value_col``) structs, or null for a text with no spans."""
    grouped = spans.groupBy("row_key").agg(
        expr(f"sort_array(collect_set(struct(start, end, {value_col}))) AS chunks")
    )
    return texts.join(prevent_broadcast(grouped), "row_key", "left")


def encode_shared_chunks(
    texts: DataFrame, spans: DataFrame, get_bpe: Callable[[], ByteBpe]
) -> DataFrame:
    """Encode one occurrence of each distinct chunk in ``spans`` and return its ``digest`` and packed ``ids``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            chunks = {
                span["digest"]: row["text"][span["start"] : span["end"]]
                for row in rows
                for span in row["chunks"]
            }
            packed_ids = [
                ids.tobytes() for ids in get_bpe().encode_all(list(chunks.values()))
            ]
            yield pa.record_batch({"digest": list(chunks), "ids": packed_ids})

    first_occurrences = spans.groupBy("digest").agg(
        expr("min(struct(row_key, start, end)) AS source")
    )
    sources = MaterializedTable(first_occurrences.select("digest", "source.*"))
    candidates, _ = sifted(
        texts, col("row_key"), sources.frame.select("row_key"), sources.rows
    )
    source_texts = (
        _with_chunks(candidates, sources.frame, "digest")
        .where("chunks IS NOT NULL")
        .select("text", "chunks")
    )
    return materialize(
        source_texts.mapInArrow(encode_batches, "digest binary, ids binary")
    )


def _word_start_before(text: str, offset: int) -> int:
    while (offset := text.rfind(" ", 0, offset)) > 0:
        if _SPACE_AFTER_VISIBLE.match(text, offset - 1):
            return offset
    return 0


def _count_covering_tokens(bpe: ByteBpe, ids: Iterator[int], text: str) -> int:
    """Count the tokens from ``ids`` needed to cover the bytes of ``text``."""
    count, remaining_bytes = 0, len(text.encode())
    while remaining_bytes > 0:
        count = count + 1
        remaining_bytes = remaining_bytes - bpe.token_bytes[next(ids)]
    return count


def _append_with_boundary_repair(
    bpe: ByteBpe, ids: array, next_ids: array, text: str, boundary: int, end: int
) -> None:
    """Extend ``ids`` in place from ``text[:boundary]`` to ``text[:end]``, given ``next_ids`` for the added span.

    The re-encoded window grows by one word on each side where its edge token differs from the existing one. The
    window is aligned to word starts, so matching edge tokens guarantee that nothing outside it changes.
    """
    left = boundary
    right = boundary
    left_matches = False
    right_matches = False
    while not (left_matches and right_matches):
        if not left_matches:
            left = _word_start_before(text, left)
        if not right_matches:
            right = (
                match.start()
                if (match := WORD_START.search(text, right + 1, end))
                else end
            )
        window_ids = bpe.encode(text[left:right])
        prefix_len = len(ids) - _count_covering_tokens(
            bpe, reversed(ids), text[left:boundary]
        )
        num_replaced = _count_covering_tokens(bpe, iter(next_ids), text[boundary:right])
        left_matches = left == 0 or window_ids[0] == ids[prefix_len]
        right_matches = right == end or window_ids[-1] == next_ids[num_replaced - 1]
    del ids[prefix_len:]
    ids.extend(window_ids)
    ids.extend(next_ids[num_replaced:])


def _split_at_shared_chunks(
    text: str, shared: list[tuple[int, int, bytes]]
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield (start, end, packed IDs) for each shared chunk and (start, end, None) for each unshared span."""
    offset = 0
    for start, end, packed_ids in shared:
        if offset < start:
            yield offset, start, None
        yield start, (offset := end), packed_ids
    if offset < len(text):
        yield offset, len(text), None


def encode_with_chunks(
    bpe: ByteBpe, texts: list[str], shared: list[list[tuple[int, int, bytes]]]
) -> Iterator[np.ndarray]:
    """Yield each text's token IDs, reusing its ``shared`` chunks, given as sorted (start, end, packed IDs) tuples."""
    splits = [
        (text, list(_split_at_shared_chunks(text, chunks)))
        for text, chunks in zip(texts, shared)
    ]
    unshared_ids = iter(
        bpe.encode_all(
            [
                text[start:end]
                for text, spans in splits
                for start, end, cached in spans
                if not cached
            ]
        )
    )
    for text, spans in splits:
        ids = array(bpe.id_type.char)
        for start, end, cached in spans:
            next_ids = array(bpe.id_type.char, cached or next(unshared_ids).tobytes())
            if start:
                _append_with_boundary_repair(bpe, ids, next_ids, text, start, end)
            else:
                ids = next_ids
        yield np.frombuffer(ids, bpe.id_type).astype(ID_TYPE)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each document, returning one row per input row with ``doc_id`` and the token ``ids`` of its full text.

    With ``round_trip``, add a ``decoded`` column with the text decoded from those IDs. Each repeated chunk is encoded
    once, with no limit on the number of chunks. The token IDs do not depend on ``chunk_chars``.

    Null and empty texts produce no tokens, and texts are never truncated. Null document IDs and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    if chunk_chars < _HASH_WINDOW:
        raise ValueError(f"chunk_chars must be at least {_HASH_WINDOW}")
    get_bpe = cache_per_worker(
        docs.sparkSession,
        ByteBpe,
        read_tokenizer_json(tokenizer_path),
        _WORD_CACHE_SIZE,
    )
    texts = docs.select(row_key(docs).alias("row_key"), sanitize_utf8().alias("text"))
    spans = find_repeated_chunks(texts, chunk_chars)
    encoded_spans = splittable_join(
        spans.frame,
        prevent_broadcast(encode_shared_chunks(texts, spans.frame, get_bpe)),
        ["digest"],
    )
    candidates, unshared_texts = sifted(
        texts, col("row_key"), spans.frame.select("row_key"), spans.rows
    )
    prepared = _with_chunks(candidates, encoded_spans, "ids").unionByName(
        unshared_texts, allowMissingColumns=True
    )
    result_type = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.string()})

    @arrow_udf("ids array<int>, decoded string")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_chunks in batches:
            for rows in text_slices(batch_texts):
                shared = [
                    [tuple(chunk.values()) for chunk in chunks or ()]
                    for chunks in batch_chunks[rows].to_pylist()
                ]
                results = encode_with_chunks(
                    get_bpe(), batch_texts[rows].to_pylist(), shared
                )
                yield pa.array(
                    [
                        (ids, get_bpe().decode(ids) if round_trip else None)
                        for ids in results
                    ],
                    result_type,
                )
            pa.default_memory_pool().release_unused()

    result = prepared.select(
        "row_key.doc_id", encode_batches("text", "chunks").alias("tokens")
    )
    return result.select("doc_id", "tokens.*" if round_trip else "tokens.ids")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each document's token ``ids``, returning one row per input row with ``doc_id`` and ``text``.

    Null lists are treated as empty, and null or unknown token IDs are skipped. Null document IDs and duplicate rows
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    get_bpe = cache_per_worker(
        encoded.sparkSession, ByteBpe, read_tokenizer_json(tokenizer_path)
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(pc.list_value_length(batch).to_numpy()):
                yield pa.array(
                    [
                        get_bpe().decode(ids.values.drop_null().to_numpy())
                        for ids in batch[rows]
                    ],
                    pa.string(),
                )

    return encoded.select(
        "doc_id", decode_batches(expr("coalesce(ids, array())")).alias("text")
    )
