import random
import unicodedata
from itertools import groupby

import pytest

from ownerline.functions.names import NAME_STOP_WORDS
from ownerline.operators.misspellings import find_nearest_names
from ownerline.operators.similarity import find_similar_companies
from ownerline.queries import names as queries
from tests.support import assert_same_rows, get_final_plan, frame


def _edits(left: str, right: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance if it is at most ``max_distance``, otherwise a value above that limit."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    mismatch_index = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if mismatch_index is None:
        return abs(len(left) - len(right))
    left, right = left[mismatch_index:], right[mismatch_index:]
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return (
        1 + min(_edits(*suffixes, max_distance - 1) for suffixes in suffix_pairs)
        if max_distance
        else 1
    )


def _expected_nearest_match(name: str, id_by_name: dict[str, str]) -> dict:
    candidates = [
        (distance, known_name)
        for known_name in id_by_name
        if (distance := _edits(name.lower(), known_name.lower())) <= 2
    ]
    distance, known_name = min(candidates, default=(None, None))
    tie_count = sum(
        candidate_distance == distance for candidate_distance, _ in candidates
    )
    return {
        "name": name,
        "matched_name": known_name,
        "distance": distance,
        "bvd_id": id_by_name.get(known_name),
        "tied": tie_count,
    }


def _trigrams(name: str) -> set[str]:
    def is_word_char(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "M", "Nd"))

    text = unicodedata.normalize("NFC", name).lower().replace(".", "")
    words = [
        "".join(chars) for is_word, chars in groupby(text, is_word_char) if is_word
    ]
    normalized = " ".join(word for word in words if word not in NAME_STOP_WORDS)
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


def _expected_similar_pairs(firms: list[dict]) -> list[dict]:
    latest_names = {
        row["bvd_id_number"]: row["companyname"]
        for row in firms
        if row["bvd_id_number"] and row["companyname"]
    }
    company_trigrams = sorted(
        (bvd_id, _trigrams(name)) for bvd_id, name in latest_names.items()
    )
    return [
        {
            "id_a": id_a,
            "id_b": id_b,
            "similarity": len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b),
        }
        for i, (id_a, trigrams_a) in enumerate(company_trigrams)
        for id_b, trigrams_b in company_trigrams[i + 1 :]
        if not trigrams_a.isdisjoint(trigrams_b)
        and 10 * len(trigrams_a & trigrams_b) >= 7 * len(trigrams_a | trigrams_b)
    ]


def _add_typos(name: str, num_edits: int, rng: random.Random, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name


def test_fuzzy_owner_match(spark, tables):
    id_by_name = {
        row["name"]: row["bvd_id"] for row in tables.sql(queries.NAME_DICTIONARY_SQL)
    }
    expected = [
        _expected_nearest_match(row["name"], id_by_name)
        for row in tables.sql(queries.UNRESOLVED_OWNERS_SQL)
    ]
    assert_same_rows(queries.fuzzy_owner_match(spark, tables.folder), expected)


def test_finds_all_candidates_regardless_of_edit_position(spark):
    rng = random.Random(0)
    alphabet = "abÄ \U0001f600"
    known_names = {
        "".join(rng.choices(alphabet, k=rng.choice([*range(1, 35), 260])))
        for _ in range(300)
    }
    id_by_name = {name: f"ID{i}" for i, name in enumerate(sorted(known_names))}
    query_names = {
        _add_typos(name, edits, rng, alphabet)
        for name in id_by_name
        for edits in (1, 2, 2, 2, 2, 3)
    } - {""}
    query_names |= {
        variant
        for name in id_by_name
        for variant in (f"xy{name}", f"{name}xy", name[2:], name[:-2])
        if variant
    }
    matches_df = find_nearest_names(
        spark.createDataFrame([(name,) for name in query_names], "name string"),
        spark.createDataFrame(list(id_by_name.items()), "name string, bvd_id string"),
    )
    assert_same_rows(
        matches_df, [_expected_nearest_match(name, id_by_name) for name in query_names]
    )


def test_splits_oversized_block_with_common_suffix_without_losing_matches(spark):
    rng = random.Random(1)
    alphabet = "abcdefgh"
    suffix = " Investments Private Limited"
    stems = sorted({"".join(rng.choices(alphabet, k=6)) for _ in range(700)})
    id_by_name = {stem + suffix: stem for stem in stems}
    query_names = {
        _add_typos(stem, rng.randrange(1, 4), rng, alphabet) + suffix
        for stem in stems[::2]
    }
    matches_df = find_nearest_names(
        spark.createDataFrame([(name,) for name in query_names], "name string"),
        spark.createDataFrame(list(id_by_name.items()), "name string, bvd_id string"),
        crowd=100,
    )
    assert get_final_plan(matches_df).count("SortMergeJoin [signature") > 1
    assert_same_rows(
        matches_df, [_expected_nearest_match(name, id_by_name) for name in query_names]
    )


def test_similar_company_names(spark, tables):
    firms = sorted(tables["firm_years"], key=lambda row: row["row_no"])
    assert_same_rows(
        queries.find_similar_company_names(spark, tables.folder),
        _expected_similar_pairs(firms),
    )


@pytest.mark.parametrize("crowd", [1000, 6])
def test_finds_all_similar_pairs_regardless_of_name_length(spark, crowd):
    rng, alphabet = random.Random(0), "abcdefghij"
    lengths = [*range(2, 30), *range(60, 160, 7)]
    stems = [
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(2)
    ] + ["aaa", "aaaa", "abab"]
    names = [
        _add_typos(stem, rng.randrange(2 + len(stem) // 20), rng, alphabet)
        for stem in stems
        for _ in range(4)
    ]
    names += [
        stem[: int(len(stem) * fraction + 0.5)]
        for stem in stems
        for fraction in (0.7, 0.75, 1)
    ]
    firms = [
        {"bvd_id_number": f"ID{i}", "companyname": name} for i, name in enumerate(names)
    ]
    assert_same_rows(
        find_similar_companies(frame(spark, "firm_years", firms), crowd=crowd),
        _expected_similar_pairs(firms),
    )
