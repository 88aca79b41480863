"""All passwords, keys and tokens here are synthetic test data."""

import hashlib
import re
import tracemalloc
from functools import cache
from itertools import pairwise
from math import inf, log2, nan
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ownerline.llm import queries
from ownerline.llm.guess_cost import (
    COMMON_PASSWORDS,
    SEGMENT_BITS,
    WALK_STEP_BITS,
    GuessCostEstimator,
    character_bits,
)

GUESSER = GuessCostEstimator(["horse", "battery"])


@pytest.mark.parametrize(
    ("value", "reading"),
    [
        ("P@ssword1987", [("P@ssword", "word"), ("1987", "date")]),
        (
            "horse24.12.1999battery",
            [("horse", "word"), ("24.12.1999", "date"), ("battery", "word")],
        ),
        ("qwertyuiop", [("qwertyuiop", "walk")]),
        ("x7Kx7Kx7Kx7Kzxcvbn", [("x7Kx7Kx7Kx7K", "repeat"), ("zxcvbn", "walk")]),
        ("jX9q2Lm", [("jX9q2Lm", "brute_force")]),
        ("", []),
    ],
)
def test_segmentation_detects_each_pattern(value, reading):
    assert [
        (value[segment.start : segment.end], segment.pattern)
        for segment in GUESSER.segmentation(value)
    ] == reading


def _keyboard_walk_bits(segment: str) -> float:
    """Return the cost in bits of a segment as a keyboard walk, covering only the keys used in the test data."""
    columns = {"a": 0, "s": 1, "d": 2, "f": 3, "9": 10, "0": 11}
    steps = [
        columns.get(key.lower(), nan) - columns.get(prev_key.lower(), nan)
        for prev_key, key in pairwise(segment)
    ]
    if len(segment) < 3 or any(abs(step) != 1 for step in steps):
        return inf
    turns, shifts = (
        sum(a != b for a, b in pairwise(seq))
        for seq in (steps, list(map(str.isupper, segment)))
    )
    return log2(94) + (1 + turns) * log2(6) + shifts + WALK_STEP_BITS * len(steps)


@cache
def _brute_force_min_bits(value: str) -> float:
    word_bits = {
        "xmz": log2(len(COMMON_PASSWORDS) + 1),
        "Xmz": log2(len(COMMON_PASSWORDS) + 1) + 1,
    }

    def segment_costs(start: int, end: int):
        segment = value[start:end]
        yield from (
            sum(map(character_bits, segment)),
            word_bits.get(segment, inf),
            _keyboard_walk_bits(segment),
        )
        if (period := (2 * segment).index(segment, 1)) < len(segment):
            run_start = min(
                i
                for i in range(start + 1)
                if value[i : end - period] == value[i + period : end]
            )
            unit_bits = (
                _brute_force_min_bits(value[run_start : run_start + period])
                - SEGMENT_BITS
            )
            yield unit_bits + log2(len(segment) / period) + log2(period) * (
                (start - run_start) % period > 0
            )

    min_bits = [0.0]
    for end in range(1, len(value) + 1):
        min_bits.append(
            min(
                min_bits[start] + SEGMENT_BITS + min(segment_costs(start, end))
                for start in range(end)
            )
        )
    return min_bits[-1]


@examples(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["éxmzé", "éXmzé", "asd", "F", "sa", "a", "é", "909"]),
            st.integers(1, 4),
        )
    )
)
def test_segmentation_cost_matches_brute_force_minimum(runs):
    value = "".join(unit * repeats for unit, repeats in runs[:5]) * 2
    estimator = GuessCostEstimator(["xmz"])
    assert estimator.bits(value) == pytest.approx(_brute_force_min_bits(value))
    assert (
        "".join(
            value[segment.start : segment.end]
            for segment in estimator.segmentation(value)
        )
        == value
    )


@pytest.mark.parametrize("length", [32, 33, 3000])
def test_repeats_and_keyboard_walks_have_no_length_limit(length):
    unit = "".join(Random(length).choices("bkmqxzKQXZ", k=length))
    assert GUESSER.bits(unit * 4) == pytest.approx(GUESSER.bits(unit) + 2)
    keyboard_walk = "1234567890poiuytrewqasdfghjkl;/.,mnbvcxz"
    assert [segment.pattern for segment in GUESSER.segmentation(keyboard_walk)] == [
        "walk"
    ]


def test_segmentation_memory_is_bounded_per_character():
    value = "x7K#" * 2500
    tracemalloc.start()
    segments = GUESSER.segmentation(value)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [segment.pattern for segment in segments] == [
        "repeat"
    ] and peak_bytes < 50 * len(value)


def _find_pattern_spans(text: str) -> list[tuple]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
