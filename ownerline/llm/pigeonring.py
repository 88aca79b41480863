"""Connect 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, then from some segment on, every
chain of k consecutive segments differs in at most k * d / m bits. With m = d + 1 those budgets are 0, 1, 2 and so on.

The first budgets of a chain are enforced by the shuffle: k segments with fewer than k differences match outside k - 1
of their halves, so each way to exclude those halves gives a bucket key. The remaining budgets prune a bucket's
candidate pairs before the full distance is computed. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ownerline.operators.skew import splittable_join
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable

SLICE_ROWS = 1024

_MAX_SUPPORTED_DISTANCE = 31
_MAX_KEYED_LINKS = 5
# Expected number of unrelated fingerprints per bucket above which longer keys justify the extra keys they require.
_COLLISIONS_PER_BUCKET = 16


class Ring:
    """Segment bit masks and distance budgets for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
            raise ValueError(
                f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
            )
        self.max_distance = max_distance
        self.size = max_distance + 1
        bounds = [64 * index // (2 * self.size) for index in range(2 * self.size + 1)]
        self._halves = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        # Chain bit masks, indexed by start segment and chain length minus one.
        self._chains = np.array(
            [
                list(accumulate(self._halves_from(start)))[1::2]
                for start in range(self.size)
            ],
            np.uint64,
        )

    def _halves_from(self, start: int) -> list[int]:
        return self._halves[2 * start :] + self._halves[: 2 * start]

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // self.size

    def keyed_links(self, num_fingerprints: int) -> int:
        """Return the chain length that keys must cover to keep buckets small. Affects performance, not results."""
        max_length = min(self.size, _MAX_KEYED_LINKS)
        for chain_length in range(2, max_length):
            if num_fingerprints <= _COLLISIONS_PER_BUCKET * 2 ** (
                32 * (chain_length + 1) / self.size
            ):
                return chain_length
        return max_length

    def key_masks(self, chain_length: int) -> list[tuple[int, int]]:
        """Return start segments with bit masks. A pair whose chain is within budget matches on a mask of its start."""
        masks = []
        for start in range(self.size):
            halves = self._halves_from(start)[: 2 * chain_length]
            for excluded in combinations(
                range(2 * chain_length), self.budget(chain_length)
            ):
                if all(
                    sum(half < 2 * length for half in excluded) <= self.budget(length)
                    for length in range(1, chain_length)
                ):
                    masks.append(
                        (start, sum(halves) - sum(halves[half] for half in excluded))
                    )
        return masks

    def within_budgets(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs whose chain from its start meets every budget short of the full ring."""
        candidates = np.arange(len(differences))
        for chain_length in reversed(range(1, self.size)):
            distances = np.bitwise_count(
                differences[candidates]
                & self._chains[starts[candidates], chain_length - 1]
            )
            candidates = candidates[distances <= self.budget(chain_length)]
        return candidates


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every entry of ``roots`` at the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_forest_edges(
    ring: Ring, tiles: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs within each tile, with at most one edge per fingerprint."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    rows = np.arange(len(tiles))
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        differences = bits[rows] ^ bits[rows + offset]
        candidates = ring.within_budgets(differences, starts[rows])
        matches = rows[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays split only at tile boundaries. Batches must be sorted by tile, their first column."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.concatenate(
            [remainder, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_tile_start = np.searchsorted(columns[0], columns[0, -1])
        yield columns[:, :last_tile_start]
        remainder = columns[:, last_tile_start:]
    yield remainder


def _assign_tiles(bucketed: DataFrame, slice_rows: int) -> DataFrame:
    """Assign one ``tile`` per bucket. Skewed buckets are salted into slices, with one tile per pair of slices."""
    skewed_buckets = MaterializedTable(
        bucketed.groupBy("bucket").count().where(f"count > {2 * slice_rows}")
    )
    if not skewed_buckets.rows:
        return bucketed.selectExpr("bucket AS tile", "start", "fingerprint")
    with_counts = splittable_join(bucketed, skewed_buckets.frame, ["bucket"], "left")
    salted = with_counts.selectExpr(
        "*", f"coalesce(ceil(count / {slice_rows}), 1) AS slices"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), slices) AS own",
        "explode(sequence(0L, slices - 1)) AS other",
    )
    tile_sql = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    return salted.where("own <> other OR slices = 1").selectExpr(
        tile_sql, "start", "fingerprint"
    )


def find_hamming_edges(
    fingerprints: DataFrame, ring: Ring, chain_length: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return ``src, dst`` edges that connect the distinct ``fingerprint`` values exactly as all matching pairs would.

    Tasks return spanning forests, so the edge count for a cluster of near duplicates is linear rather than quadratic.
    """
    masks = [
        (start, np.uint64(mask).view(np.int64))
        for start, mask in ring.key_masks(chain_length)
    ]
    bucket_keys = [
        f"named_struct('start', {start}L, 'bucket', xxhash64({index}, fingerprint & {mask}L))"
        for index, (start, mask) in enumerate(masks)
    ]
    tiles = _assign_tiles(
        fingerprints.selectExpr(
            "fingerprint", f"inline(array({', '.join(bucket_keys)}))"
        ),
        slice_rows,
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_tile(batches):
            yield _spanning_forest_edges(ring, *columns)

    partitioned = tiles.repartition(
        get_task_count(fingerprints.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_partition_edges, "src bigint, dst bigint")
