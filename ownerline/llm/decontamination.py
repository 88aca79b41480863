"""Detect benchmark contamination in training documents.

An item-length window slides over a document's words. Its SimHash is looked up in a multi-index of the item
fingerprints (Norouzi, Punjani and Fleet, 2012): two fingerprints within r bits are within r // 4 bits on one of their
four blocks, so probing each block's neighbours finds every item in the Hamming radius. Candidates are then verified
by exact weighted Jaccard similarity of their shingles. A text shorter than the item is treated as a single window, so
truncated copies are also detected.

Words are case-folded runs of letters and digits. Shingles are weighted by character count, since long words are more
informative than short ones, and every occurrence counts.

Fingerprinting every window of every length would cost a hundred times more than reading the text. Windows are
therefore pruned when too little of their weight occurs in items of that length to reach the similarity threshold.
This pruning is lossless: it saves time without changing the results.

A small benchmark is broadcast to every task. A large one stays distributed: one pass records which benchmark shingles
occur in each chunk of text, a join on those shingles finds candidate items, and each document is searched only for
its own candidates.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, posexplode
from pyspark.sql.pandas.types import to_arrow_type

from ownerline.llm.prefix_filter import find_containment_candidates
from ownerline.llm.rows import row_key, sifted
from ownerline.llm.tasks import (
    cache_per_worker,
    map_texts,
    sanitize_utf8,
    split_segments,
)
from ownerline.operators.skew import (
    prevent_broadcast,
    with_running_totals,
    splittable_join,
)
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

BATCH_BYTES = 8 << 20

_WORD = re.compile(r"[^\W_]+")
_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PRESENCE_BITS = 24
# Floating-point tolerance, so that rounding cannot reject a window exactly at a threshold.
_ROUNDING = 1e-6
_MATCHES = "array<struct<item_no: bigint, similarity: double, distance: int, first_word: bigint, words: int>>"
# SplitMix64 constants. Its finalizer mixes the combined word hashes across all bits.
_STEP = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to an item. Similarity 0.75 gives a Hamming distance of about 11 +/- 3 bits.

    Items are short, and editing one word changes up to ``shingle_words`` shingles. With two-word shingles, an item of
    about 16 words or more is still detected after one edit.
    """

    shingle_words: int = 2
    radius: int = 19
    min_similarity: float = 0.75

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 64
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"unusable settings: {self}")


def tokenize_words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def shingle_hashes(words: list[str], width: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    count = len(words) - width + 1
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * np.uint64(_STEP) + word_hashes[offset : offset + count]
    for shift, factor in _MIXERS:
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return hashes


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[width:] - prefix_sums[:-width]


def shingle_weights(words: list[str], width: int) -> np.ndarray:
    return _sliding_sums(np.fromiter(map(len, words), np.int64, len(words)), width)


def weighted_simhash(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.packbits(2 * (weights @ bits) > weights.sum()).view(np.uint64)[0]


def weighted_jaccard(words: list[str], other_words: list[str], width: int) -> float:
    """Return the weight of the intersection of the two shingle multisets divided by the weight of their union."""
    left, right = (
        Counter(zip(*[seq[offset:] for offset in range(width)]))
        for seq in (words, other_words)
    )

    def total_weight(shingles: Counter) -> int:
        return sum(
            count * sum(map(len, shingle)) for shingle, count in shingles.items()
        )

    return total_weight(left & right) / total_weight(left | right)


def _deduplicate_windows(
    windows: np.ndarray, hashes: np.ndarray, window_size: int
) -> list[int]:
    """Deduplicate windows by their shingles, keeping the first, so that a repeated passage is scored only once."""
    if len(windows) > 1:
        _, first_indices = np.unique(
            _sliding_sums(hashes.view(np.int64), window_size)[windows],
            return_index=True,
        )
        windows = np.sort(windows[first_indices])
    return windows.tolist()


def _probe_sorted_table(
    table: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching indices in a sorted table, in probe order, and the match count for each probe."""
    starts = np.searchsorted(table, probes)
    counts = np.searchsorted(table, probes, side="right") - starts
    return (
        np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(counts.sum()),
        counts,
    )


class HammingIndex:
    """Index for Hamming radius queries, backed by a sorted table of each fingerprint's four 16-bit blocks."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = self._block_keys(fingerprints)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // _BLOCKS

    @staticmethod
    def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
            + np.arange(_BLOCKS) * _BLOCK_VALUES
        ).ravel()

    def near(self, fingerprint: np.uint64) -> list[tuple[int, int]]:
        """Return the index and Hamming distance of every indexed fingerprint within the radius."""
        probes = (
            self._block_keys(np.array([fingerprint]))[:, None] ^ self._flips
        ).ravel()
        indices = np.unique(self._owners[_probe_sorted_table(self._keys, probes)[0]])
        distances = np.bitwise_count(self._fingerprints[indices] ^ fingerprint)
        return [
            pair
            for pair in zip(indices.tolist(), distances.tolist())
            if pair[1] <= self._radius
        ]


class _ItemLengthIndex:
    """Index of items with the same word count, searched with sliding windows of that length."""

    def __init__(
        self, items: list[tuple[int, str]], length: int, matching: MatchConfig
    ):
        self.length = length
        self.width = min(length, matching.shingle_words)
        self._items = items
        self._min_similarity = matching.min_similarity
        hashes, fingerprints, total_weights = [], [], []
        for words in (tokenize_words(text) for _, text in items):
            weights = shingle_weights(words, self.width)
            hashes.append(shingle_hashes(words, self.width))
            fingerprints.append(weighted_simhash(hashes[-1], weights))
            total_weights.append(weights.sum())
        self.shingles = np.unique(np.concatenate(hashes))
        self._lightest = min(total_weights)
        self.least_common = matching.min_similarity * self._lightest
        self._index = HammingIndex(np.array(fingerprints), matching.radius)

    def search(
        self,
        words: list[str],
        hashes: np.ndarray,
        weights: np.ndarray,
        hits: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield item matches in ``words``. ``hits`` holds the positions of the shingles that occur in these items."""
        length = min(self.length, len(words))
        window_size = length - self.width + 1
        hit_weights = np.zeros_like(weights)
        hit_weights[hits] = weights[hits]
        overlap = _sliding_sums(hit_weights, window_size)
        total = _sliding_sums(weights, window_size)
        upper_bound = overlap / (total + np.maximum(self._lightest - overlap, 0))
        for start in _deduplicate_windows(
            np.flatnonzero(upper_bound >= self._min_similarity), hashes, window_size
        ):
            fingerprint = weighted_simhash(
                hashes[start : start + window_size],
                weights[start : start + window_size],
            )
            for item_index, distance in self._index.near(fingerprint):
                item_no, text = self._items[item_index]
                similarity = weighted_jaccard(
                    words[start : start + length], tokenize_words(text), self.width
                )
                if similarity >= self._min_similarity:
                    yield item_no, similarity, distance, start, length


class _ShingleWidthIndex:
    """Inverted index from shingles of one width to the item-length groups that contain them."""

    def __init__(self, groups: list[_ItemLengthIndex], min_similarity: float):
        shingles = np.concatenate([group.shingles for group in groups])
        order = np.argsort(shingles)
        self._groups = groups
        self._shingles = shingles[order]
        self._group_of = np.repeat(
            np.arange(len(groups)), [len(group.shingles) for group in groups]
        )[order]
        self._min_similarity = min_similarity
        self._least_common = np.array([group.least_common for group in groups])
        self._slot_shift = np.uint64(
            64 - min(len(shingles).bit_length() + 8, _PRESENCE_BITS)
        )
        self._present = np.zeros(1 << 64 - int(self._slot_shift), bool)
        self._present[shingles >> self._slot_shift] = True

    def _in_rich_windows(
        self, weights: np.ndarray, maybe_indexed: np.ndarray
    ) -> np.ndarray:
        """Flag shingles in windows at least as long as the shortest item with enough potentially matching weight."""
        window_size = min(
            self._groups[0].length - self._groups[0].width + 1, len(weights)
        )
        prefix_scores = np.append(
            0, np.cumsum(weights * (maybe_indexed - self._min_similarity + _ROUNDING))
        )
        suffix_max = np.maximum.accumulate(prefix_scores[::-1])
        starts = np.flatnonzero(
            prefix_scores[:-window_size] <= suffix_max[::-1][window_size:]
        )
        ends = np.zeros(len(weights), np.int64)
        ends[starts] = len(weights) - np.searchsorted(suffix_max, prefix_scores[starts])
        return np.maximum.accumulate(ends) > np.arange(len(weights))

    def search(self, words: list[str]) -> Iterator[tuple]:
        if len(words) < (width := self._groups[0].width):
            return
        hashes = shingle_hashes(words, width)
        weights = shingle_weights(words, width)
        maybe_indexed = self._present[hashes >> self._slot_shift]
        if not len(
            positions := np.flatnonzero(
                maybe_indexed & self._in_rich_windows(weights, maybe_indexed)
            )
        ):
            return
        entries, counts = _probe_sorted_table(self._shingles, hashes[positions])
        positions = np.repeat(positions, counts)
        group_ids = self._group_of[entries]
        hit_weights = np.bincount(group_ids, weights[positions], len(self._groups))
        for group_id in np.flatnonzero(
            hit_weights + _ROUNDING >= self._least_common
        ).tolist():
            yield from self._groups[group_id].search(
                words, hashes, weights, positions[group_ids == group_id]
            )


def _overlapping_word_chunks(
    text: str, overlap: int
) -> Iterator[tuple[int, list[str]]]:
    """Yield (word offset, words) for consecutive chunks that overlap by ``overlap`` words."""
    offset, words = 0, []
    for segment in split_segments(text):
        if (stride := len(words) - overlap) > 0:
            yield offset, words
            offset, words = offset + stride, words[stride:]
        words += tokenize_words(segment)
    yield offset, words


class BenchmarkIndex:
    """Search index over numbered benchmark items. An item shorter than a shingle is treated as a single shingle."""

    def __init__(self, items: list[tuple[int, str]], matching: MatchConfig):
        by_length = defaultdict(list)
        by_width = defaultdict(list)
        for item in items:
            by_length[len(tokenize_words(item[1]))].append(item)
        for length in sorted(by_length.keys() - {0}):
            group = _ItemLengthIndex(by_length[length], length, matching)
            by_width[group.width].append(group)
        self._widths = [
            _ShingleWidthIndex(groups, matching.min_similarity)
            for groups in by_width.values()
        ]
        self._longest = max(by_length, default=0)

    def matches(self, text: str) -> list[tuple]:
        """Return the most similar window for each item found in the text, breaking ties by earliest position."""
        best = {}
        for offset, words in _overlapping_word_chunks(text, self._longest):
            for width_index in self._widths:
                for item_no, similarity, distance, start, length in width_index.search(
                    words
                ):
                    if item_no not in best or similarity > best[item_no][1]:
                        best[item_no] = (
                            item_no,
                            similarity,
                            distance,
                            offset + start,
                            length,
                        )
        return list(best.values())


def _match_by_broadcast(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Broadcast all items and search every document without a shuffle."""
    item_rows = [tuple(row) for row in items.select("item_no", "text").collect()]
    get_index = cache_per_worker(
        docs.sparkSession, partial(BenchmarkIndex, matching=matching), item_rows
    )
    matches_col = map_texts(lambda text: get_index().matches(text), _MATCHES, "text")
    return materialize(docs.select(row_key(docs).alias("row_key"), inline(matches_col)))


def _weighted_shingles(text: str, shingle_words: int) -> list[tuple[int, int, int]]:
    """Return (hash, total weight, item word count) for each distinct shingle of an item."""
    words, weights = tokenize_words(text), Counter()
    if width := min(len(words), shingle_words):
        hashes = shingle_hashes(words, width).view(np.int64)
        for shingle, weight in zip(
            hashes.tolist(), shingle_weights(words, width).tolist()
        ):
            weights[shingle] += weight
    return [(*entry, len(words)) for entry in weights.items()]


def _shingles_by_chunk(text: str, widths: list[int], longest: int) -> list[np.ndarray]:
    """Return each chunk's distinct shingle hashes. Every window of up to ``longest`` words lies within some chunk."""
    return [
        np.unique(np.concatenate(hashes)).view(np.int64)
        for _, words in _overlapping_word_chunks(text, longest)
        if (
            hashes := [
                shingle_hashes(words, width) for width in widths if width <= len(words)
            ]
        )
    ]


def _candidates(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> MaterializedTable:
    """Return candidate (``row_key``, ``item_no``) pairs where the text may contain the item.

    There are no false negatives: a window's similarity is at most the fraction of the item's weight in its chunk.
    """
    shingle_item = partial(_weighted_shingles, shingle_words=matching.shingle_words)
    shingles_col = map_texts(
        shingle_item, "array<struct<token: bigint, weight: bigint, words: int>>", "text"
    )
    item_shingles = MaterializedTable(
        items.select(col("item_no").alias("set_no"), inline(shingles_col)),
        widths=f"collect_set(least(words, {matching.shingle_words}))",
        longest="coalesce(max(words), 0)",
    )
    chunks_col = map_texts(
        partial(_shingles_by_chunk, **item_shingles.measured),
        "array<array<bigint>>",
        "text",
    )
    doc_shingles = texts.select(
        "row_key", posexplode(chunks_col).alias("stretch_no", "tokens")
    ).selectExpr("struct(row_key, stretch_no) AS holder", "explode(tokens) AS token")
    prefiltered, _ = sifted(
        doc_shingles,
        col("token"),
        item_shingles.frame.select("token"),
        item_shingles.rows,
    )
    shingle_hits = MaterializedTable(prefiltered.distinct())
    pairs = find_containment_candidates(
        shingle_hits.frame, item_shingles.frame, matching.min_similarity
    )
    candidates = MaterializedTable(
        pairs.selectExpr("holder.row_key", "set_no AS item_no").distinct()
    )
    shingle_hits.discard()
    item_shingles.discard()
    return candidates


def _match_by_join(
    docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join each document to its candidate items and search for them one ``batch_no`` at a time."""

    @arrow_udf(_MATCHES)
    def search_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        def find_matches(text: pa.Scalar, item_list: pa.Scalar) -> list[tuple]:
            return BenchmarkIndex(
                [tuple(item.values()) for item in item_list.as_py()], matching
            ).matches(text.as_py())

        yield from (
            pa.array(list(map(find_matches, *batch)), arrow_type) for batch in batches
        )

    arrow_type = to_arrow_type(search_batches.returnType)
    texts = docs.select(row_key(docs).alias("row_key"), sanitize_utf8().alias("text"))
    candidates = _candidates(texts, items, matching)
    candidate_items = splittable_join(
        candidates.frame, prevent_broadcast(items), ["item_no"]
    )
    item_batches = candidate_items.groupBy("row_key", "batch_no").agg(
        expr("collect_list(struct(item_no, text)) AS items")
    )
    candidate_docs, _ = sifted(
        texts, col("row_key"), candidates.frame.select("row_key"), candidates.rows
    )
    joined = candidate_docs.repartition(
        get_task_count(docs.sparkSession), "row_key"
    ).join(prevent_broadcast(item_batches), "row_key")
    return materialize(
        joined.select("row_key", inline(search_batches("text", "items")))
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per matching document and item: ``row_key, item_id, similarity, distance, first_word, words``.

    Each task holds at most about ``batch_bytes`` of items. A benchmark within that size is broadcast and no document
    is shuffled; a larger one is joined to its candidate documents, with the same result. Both strategies shingle the
    corpus once. Items with identical text are reported under their smallest ``item_id``, and items without words
    never match.
    """
    distinct_items = benchmark.groupBy(sanitize_utf8().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    numbered = with_running_totals(
        distinct_items, ["text"], {"item_no": "1", "bytes_so_far": "octet_length(text)"}
    )
    batch_no = expr(f"(bytes_so_far - octet_length(text)) div {batch_bytes}")
    items = MaterializedTable(
        numbered.withColumn("batch_no", batch_no), size="coalesce(max(bytes_so_far), 0)"
    )
    match_fn = (
        _match_by_broadcast if items.measured["size"] <= batch_bytes else _match_by_join
    )
    item_ids = items.frame.select("item_no", "item_id")
    return splittable_join(
        match_fn(docs, items.frame, matching).distinct(), item_ids, ["item_no"]
    ).drop("item_no")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``contaminated``, the match count ``n_items`` and the best match.

    The match columns are ``item_id, similarity, distance, first_word, words``, all null for a clean document. Ties in
    similarity are broken by earliest position, then by smallest ``item_id``.

    Null and empty texts are clean, and long texts are searched in full. Null IDs and duplicate rows are preserved.
    Other columns are ignored. Empty input returns no rows, and an empty benchmark marks every document as clean.
    """
    match = "struct(item_id, similarity, distance, first_word, words)"
    summary = (
        find_benchmark_matches(docs, benchmark, matching)
        .groupBy("row_key")
        .agg(
            expr("count(*) AS n_items"),
            expr(f"min_by({match}, struct(-similarity, first_word, item_id)) AS best"),
        )
    )
    return splittable_join(
        docs.select(row_key(docs).alias("row_key")), summary, ["row_key"], "left"
    ).selectExpr(
        "row_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``contamination_report`` marks as clean, with all columns unchanged."""
    contaminated = materialize(
        find_benchmark_matches(docs, benchmark, matching).select("row_key").distinct()
    )
    return docs.join(
        contaminated, row_key(docs) == contaminated["row_key"], "left_anti"
    )
