from random import Random

import pytest

from ownerline.llm.prefix_filter import find_containment_candidates
from tests.support import collect_tuples


@pytest.mark.parametrize("min_share", [0.25, 0.75, 1.0])
def test_keeps_pairs_meeting_threshold_and_prunes_low_containment_pairs(
    spark, min_share
):
    rng = Random(1)
    # Token 0 appears in every weighted set and every holder's token set.
    weighted_sets = [
        {token: rng.randint(1, 4) for token in [0, *rng.sample(range(1, 30), i % 9)]}
        for i in range(60)
    ]
    holder_tokens = [
        {0, *rng.sample(range(1, 30), rng.randint(0, 20))} for _ in range(80)
    ]

    def brute_force_pairs(threshold: float) -> set[tuple[int, int]]:
        return {
            (holder_id, set_no)
            for holder_id, tokens in enumerate(holder_tokens)
            for set_no, weights in enumerate(weighted_sets)
            if sum(weights.get(token, 0) for token in tokens)
            >= threshold * sum(weights.values())
        }

    token_rows = [
        (holder_id, token)
        for holder_id, tokens in enumerate(holder_tokens)
        for token in tokens
    ]
    weight_rows = [
        (set_no, *entry)
        for set_no, weights in enumerate(weighted_sets)
        for entry in weights.items()
    ]
    candidates_df = find_containment_candidates(
        spark.createDataFrame(token_rows, "holder int, token int"),
        spark.createDataFrame(weight_rows, "set_no int, token int, weight int"),
        min_share,
    )
    pairs = set(collect_tuples(candidates_df))
    assert (
        brute_force_pairs(min_share)
        <= pairs
        <= brute_force_pairs(min(min_share, 1 - min_share))
    )
    assert pairs < brute_force_pairs(0)
