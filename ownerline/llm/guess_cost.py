"""Estimate password guessing cost by segmenting it into words, dates, repeats, keyboard walks and brute force.

This follows the model of Wheeler (2016). Costs are in bits, the logarithm of the guesses needed, so they are additive
across segments and the minimum-cost segmentation is a shortest path.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Well-known passwords and documentation placeholders, most common first.
COMMON_PASSWORDS = (
    "password",
    "secret",
    "admin",
    "changeme",
    "example",
    "test",
    "none",
    "null",
    "true",
    "false",
    "your",
    "here",
    "token",
    "key",
    "api",
    "pass",
    "redacted",
    "placeholder",
    "required",
    "string",
    "default",
    "dummy",
    "sample",
    "letmein",
    "welcome",
    "iloveyou",
    "monkey",
    "dragon",
    "login",
    "root",
    "master",
    "guest",
    "user",
    "hello",
    "love",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "shadow",
    "superman",
    "hunter",
    "summer",
    "winter",
    "spring",
)
# The rows of a US keyboard without and with shift. A space indents a row by one key.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column, rows is _SHIFTED_ROWS)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
# Characters commonly typed in place of letters.
_LEET_SUBSTITUTIONS = str.maketrans("@4310!$57", "aaeioisst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Each date pattern with the size of its search space.
_DATE_PATTERNS = [(re.compile(_YEAR), 200)] + [
    (re.compile(rf"{first}([-./_]?){second}\1{third}"), 366 * num_years * 3)
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]

# Cost of choosing one of the five patterns for a segment.
SEGMENT_BITS = log2(5)
_MIN_PATTERN_LENGTH = 3
# Cost of extending a keyboard walk by one key.
WALK_STEP_BITS = 0.25


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float


def character_bits(character: str) -> float:
    """Return the cost of brute-forcing the character's class. Uppercase is tried after lowercase."""
    if not character.isascii():
        return log2(256)
    return log2(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    for pattern, count in _DATE_PATTERNS if value[start].isdigit() else ():
        if match := pattern.match(value, start):
            yield Segment(
                start, match.end(), "date", log2(count) + 2 * any(match.groups())
            )


def _key_step(value: str, pos: int) -> tuple[tuple[int, int], bool] | None:
    """Return the direction from the previous key and whether shift changes, or None if the keys are not adjacent."""
    prev_key = pos > 0 and _KEY_POSITIONS.get(value[pos - 1])
    key = _KEY_POSITIONS.get(value[pos])
    if (
        prev_key
        and key
        and (step := (key[0] - prev_key[0], key[1] - prev_key[1]))
        in _ADJACENT_KEY_OFFSETS
    ):
        return step, key[2] != prev_key[2]
    return None


def _extend_keyboard_walk(
    value: str, pos: int, walk: Segment | None, min_costs: array
) -> Segment | None:
    """Return the cheapest keyboard walk up to and including ``pos``, given the cheapest one up to ``pos - 1``.

    The cost covers the first key, the initial direction, each turn, one bit per shift change and a small per-key cost.
    """
    if not (step := _key_step(value, pos)) or not (
        prev_step := _key_step(value, pos - 1)
    ):
        return None
    new_walk = Segment(
        pos - 2,
        pos,
        "walk",
        log2(len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS))
        + prev_step[1]
        + WALK_STEP_BITS,
    )
    best = min(
        new_walk,
        walk or new_walk,
        key=lambda segment: min_costs[segment.start] + segment.bits,
    )
    step_bits = (
        log2(len(_ADJACENT_KEY_OFFSETS)) * (step[0] != prev_step[0])
        + step[1]
        + WALK_STEP_BITS
    )
    return Segment(best.start, pos + 1, "walk", best.bits + step_bits)


def _find_periodic_runs(value: str) -> list[tuple[int, int, int]]:
    """Return the start, end and smallest period of every maximal run that is at least two periods long.

    A run's first period contains an index that is a multiple of the period, so only those indices are checked. An index
    inside a known run whose period divides the current one is skipped, since it could only find that run again.
    """
    runs, run_by_pos = {}, [None] * len(value)
    for period in range(1, len(value) // 2 + 1):
        pos = 0
        while pos + period < len(value):
            known_run, end = run_by_pos[pos], 0
            if known_run and period % known_run[2] == 0 and pos + period < known_run[1]:
                end = known_run[1]
            elif value[pos] == value[pos + period]:
                start, end = pos, pos + period
                while start > 0 and value[start - 1] == value[start - 1 + period]:
                    start -= 1
                while end < len(value) and value[end] == value[end - period]:
                    end += 1
                if end - start >= 2 * period and (start, end) not in runs:
                    runs[start, end] = start, end, period
                    run_by_pos[start:end] = [runs[start, end]] * (end - start)
            pos = max(pos + period, end - end % period)
    return sorted(runs.values())


class _RepeatMatcher:
    """Matches repeats within one periodic run. The cost covers the repeated unit, its phase and the repeat count.

    A later candidate start that is no cheaper than an earlier one is pruned, since its repeat count cost grows faster.
    """

    def __init__(self, start: int, end: int, period: int, unit_bits: float):
        self.start = start
        self.end = end
        self._period = period
        self._unit_bits = unit_bits
        self._starts: dict[int, list[int]] = {}

    def up_to(self, end: int, min_costs: array) -> Segment:
        """Return the cheapest repeat ending at ``end``. Must be called with consecutive values of ``end``."""
        phase = (end - self.start) % self._period
        best_cost = inf
        candidate_starts = []
        for start in (*self._starts.get(phase, ()), end - 2 * self._period):
            if (cost := min_costs[start] + log2(end - start)) < best_cost:
                best_cost = cost
                candidate_starts.append(start)
        self._starts[phase] = candidate_starts
        bits = (
            self._unit_bits
            + log2(self._period if phase else 1)
            + log2((end - candidate_starts[-1]) // self._period)
        )
        return Segment(candidate_starts[-1], end, "repeat", bits)


class GuessCostEstimator:
    """Estimates guessing cost for an attacker whose dictionary ranks the common passwords first, then ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
        }
        self._prefixes = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        """Yield the dictionary matches at ``start``, each costing log2 of its rank plus one bit per leet substitution.

        Uppercase and capitalized words cost one extra bit; other mixed case costs one bit per character.
        """
        for end in range(start + _MIN_PATTERN_LENGTH, len(value) + 1):
            token = value[start:end]
            word = token.lower().translate(_LEET_SUBSTITUTIONS)
            if word not in self._prefixes:
                return
            if word in self._ranks:
                case_bits = {token.upper(): 1, token.capitalize(): 1, token.lower(): 0}
                variant_bits = case_bits.get(token, len(token)) + sum(
                    ord(char) in _LEET_SUBSTITUTIONS for char in token
                )
                yield Segment(
                    start, end, "word", log2(self._ranks[word]) + variant_bits
                )

    def segmentation(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``. Each segment costs its bits plus ``SEGMENT_BITS``."""
        # Store only the minimum cost and last segment of each prefix, since a value can be megabytes long.
        min_costs = array("d", [0]) + array("d", [inf]) * len(value)
        last_start = array("q", [0]) * len(min_costs)
        last_pattern = [""] * len(min_costs)
        brute_force, walk, matchers, pending_matchers = (
            Segment(0, 0, "brute_force", 0.0),
            None,
            [],
            defaultdict(list),
        )
        unit_bits = cache(lambda unit: self.bits(unit) - SEGMENT_BITS)
        for start, end, period in _find_periodic_runs(value):
            pending_matchers[start + 2 * period].append(
                _RepeatMatcher(
                    start, end, period, unit_bits(value[start : start + period])
                )
            )
        for pos, character in enumerate(value):
            if min_costs[pos] < min_costs[brute_force.start] + brute_force.bits:
                brute_force = Segment(pos, pos, "brute_force", 0.0)
            brute_force = Segment(
                brute_force.start,
                pos + 1,
                "brute_force",
                brute_force.bits + character_bits(character),
            )
            walk = _extend_keyboard_walk(value, pos, walk, min_costs)
            matchers = [
                matcher for matcher in matchers if pos < matcher.end
            ] + pending_matchers.pop(pos + 1, [])
            ending_here = [
                *(matcher.up_to(pos + 1, min_costs) for matcher in matchers),
                walk or brute_force,
                brute_force,
            ]
            for start, end, pattern, bits in chain(
                self._words(value, pos), _match_dates(value, pos), ending_here
            ):
                if (cost := min_costs[start] + SEGMENT_BITS + bits) < min_costs[end]:
                    min_costs[end], last_start[end], last_pattern[end] = (
                        cost,
                        start,
                        pattern,
                    )
        path, end = [], len(value)
        while end:
            start = last_start[end]
            path.append(
                Segment(
                    start,
                    end,
                    last_pattern[end],
                    min_costs[end] - min_costs[start] - SEGMENT_BITS,
                )
            )
            end = start
        return path[::-1]

    def bits(self, value: str) -> float:
        return total_bits(self.segmentation(value))


def total_bits(segmentation: list[Segment]) -> float:
    return sum(SEGMENT_BITS + segment.bits for segment in segmentation)
