"""Fuzzy matching to the nearest dictionary name within two edits, using lossless blocking to avoid a cross join.

Each dictionary name is split into equal segments. Two edits affect at most two of them; the others appear unchanged in
the misspelled name, offset by the change in length of the edited segments. Both sides are therefore hashed once per
pair of omitted segments, the query side also once per length change, and only names that share a hash are compared.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from ownerline.operators.skew import (
    TILE_ROWS,
    find_skewed_keys,
    splittable_join,
    tiled_join,
)
from ownerline.session import get_task_count
from ownerline.sources.scratch import MaterializedTable, materialize

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 8
_LAST_SEGMENT = _NUM_SEGMENTS - 1

# Each pattern holds the indices of the two omitted segments, followed by their length changes in code points.
_DICTIONARY_PATTERNS = [(*pair, 0, 0) for pair in combinations(range(_NUM_SEGMENTS), 2)]
_QUERY_PATTERNS = [
    *[
        (*pair, *deltas)
        for pair in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in product((-1, 0, 1), repeat=2)
    ],
    # When both edits fall in one segment, the choice of the other omitted segment is arbitrary.
    *[
        (segment, _LAST_SEGMENT, delta, 0)
        for segment in range(_LAST_SEGMENT)
        for delta in (-2, 2)
    ],
    *[(_LAST_SEGMENT - 1, _LAST_SEGMENT, 0, delta) for delta in (-2, 2)],
]


def _with_signatures(
    df: DataFrame, name_column: str, patterns: list[tuple]
) -> DataFrame:
    """Explode by pattern, hashing retained segments into ``signature`` and storing omitted ones in ``*_rest``."""
    rest_column = f"{name_column}_rest"
    patterns_sql = ", ".join(f"array{pattern}" for pattern in patterns)
    exploded = df.repartition(get_task_count(df.sparkSession)).selectExpr(
        "*", f"explode(array({patterns_sql})) AS pattern"
    )
    exploded = exploded.selectExpr(
        *df.columns,
        f"length({rest_column}) - pattern[2] - pattern[3] AS original",
        *[
            f"pattern[{index}] AS {name}"
            for index, name in enumerate(["first", "second", "growth", "later_growth"])
        ],
    )

    def build_boundary_sql(segment: str, offset: str) -> str:
        return f"(int(({segment}) * original DIV {_NUM_SEGMENTS}) + {offset})"

    boundaries = [
        "0",
        build_boundary_sql("first", "0"),
        build_boundary_sql("first + 1", "growth"),
        build_boundary_sql("second", "growth"),
    ]
    boundaries += [
        build_boundary_sql("second + 1", "growth + later_growth"),
        "(original + growth + later_growth)",
    ]
    prefix, first_omitted, middle, second_omitted, suffix = (
        f"substr({rest_column}, {start} + 1, {end} - {start})"
        for start, end in zip(boundaries, boundaries[1:])
    )
    return exploded.selectExpr(
        name_column,
        f"xxhash64(signature, original, first, second, {prefix}, {middle}, {suffix}) AS signature",
        f"concat({first_omitted}, {second_omitted}) AS {rest_column}",
    )


def _candidates(queries: DataFrame, dictionary: DataFrame, crowd: int) -> DataFrame:
    """Generate candidate (``asked``, ``known``) pairs covering all matches within two edits. May contain duplicates.

    A signature becomes skewed when many names differ only in the omitted segments, such as a short prefix before
    "Investments Private Limited". Such blocks are subdivided before joining, by splitting and hashing those segments.
    """
    queries = queries.distinct().selectExpr(
        "asked", "0L AS signature", "asked AS asked_rest"
    )
    dictionary = dictionary.distinct().selectExpr(
        "known", "0L AS signature", "known AS known_rest"
    )
    candidate_dfs, join_keys = [], ["signature"]
    while True:
        queries, dictionary = _with_signatures(
            queries, "asked", _QUERY_PATTERNS
        ), _with_signatures(dictionary, "known", _DICTIONARY_PATTERNS)
        skewed_keys = keys_to_split = find_skewed_keys(
            queries, dictionary, join_keys, crowd
        )
        if skewed_keys.rows:
            # Subdivide a block only if that produces fewer rows than joining it and there is enough text left to split.
            split_cost_expr = f"left_rows * {len(_QUERY_PATTERNS)} + right_rows * {len(_DICTIONARY_PATTERNS)}"
            expensive_keys = skewed_keys.frame.where(
                f"double(left_rows) * right_rows > {split_cost_expr}"
            )
            splittable_names = dictionary.where(
                f"length(known_rest) > {MAX_EDIT_DISTANCE}"
            )
            keys_to_split = MaterializedTable(
                splittable_join(
                    splittable_names, expensive_keys, join_keys, "left_semi"
                )
                .select(*join_keys)
                .distinct()
            )
        if not keys_to_split.rows:
            return reduce(
                DataFrame.unionByName,
                [
                    *candidate_dfs,
                    tiled_join(queries, dictionary, join_keys, crowd, skewed_keys),
                ],
            )
        unsplit_inputs = (
            splittable_join(df, keys_to_split.frame, join_keys, "left_anti")
            for df in (queries, dictionary)
        )
        candidate_dfs.append(tiled_join(*unsplit_inputs, join_keys, crowd, skewed_keys))
        queries, dictionary = (
            materialize(
                splittable_join(df, keys_to_split.frame, join_keys, "left_semi")
            )
            for df in (queries, dictionary)
        )


def find_nearest_names(
    names: DataFrame, dictionary: DataFrame, crowd: int = TILE_ROWS
) -> DataFrame:
    """Find each name's nearest case-insensitive dictionary match within two edits, and count matches at that distance.

    ``crowd`` is the number of names per signature above which a block is subdivided. It does not affect results.
    """
    queries = materialize(names.selectExpr("name", "lower(name) AS asked"))
    lowercase_dictionary = materialize(
        dictionary.groupBy(lower("name").alias("known")).agg(
            expr("min(struct(name AS matched_name, bvd_id)) AS entry"),
            expr("count(*) AS entries"),
        )
    )
    candidates = _candidates(
        queries.select("asked"), lowercase_dictionary.select("known"), crowd
    )
    scored_pairs = candidates.selectExpr(
        "asked", "known", f"levenshtein(asked, known, {MAX_EDIT_DISTANCE}) AS distance"
    )
    matches = splittable_join(
        scored_pairs.where("distance >= 0").distinct(), lowercase_dictionary, ["known"]
    )
    matches_by_distance = matches.groupBy("asked", "distance").agg(
        expr("min(entry) AS entry"), expr("sum(entries) AS tied")
    )
    nearest_matches = matches_by_distance.groupBy("asked").agg(
        expr("min(struct(distance, entry, tied)) AS best")
    )
    return splittable_join(queries, nearest_matches, ["asked"], "left").selectExpr(
        "name",
        "best.entry.matched_name",
        "best.distance",
        "best.entry.bvd_id",
        "int(coalesce(best.tied, 0)) AS tied",
    )
