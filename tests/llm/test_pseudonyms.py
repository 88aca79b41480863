"""All names, numbers and addresses here are synthetic or are published examples of their format."""

import math
import re
import unicodedata
from datetime import datetime
from functools import cache
from hashlib import sha256, shake_256
from ipaddress import ip_address
from itertools import product
from random import Random
from string import ascii_lowercase, digits

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ownerline.llm import queries
from ownerline.llm.format_cipher import FormatPreservingCipher
from ownerline.llm.pseudonyms import pseudonymise, replace_personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    to_sorted_tuples,
)

KEY = b"made up for the tests"
CIPHER = FormatPreservingCipher(KEY)
INVERSE = FormatPreservingCipher(KEY, inverse=True)
VALID_PII_SAMPLES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (017) 555-0123"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.17"),
    ("date", "2000-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("date", "25/12/1987"),
    ("date", "7/4/1976"),
    ("date", "4.7.1976"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("email", "john." + "x" * 300 + "@" + "sub." * 12 + "example.com"),
    ("email", "Jo.Doe42@mail.example.com"),
    ("email", "éè@example.com"),
]


def _pseudonymise(value: str, cipher: FormatPreservingCipher = CIPHER) -> str:
    return replace_personal_data(value, cipher)[0]


def _passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


def _format_mask(value: str) -> str:
    return re.sub("[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("count", [1, 2, 10, 97, 1000])
def test_cipher_is_invertible_permutation(count):
    encrypted = [CIPHER.number(number, count, "test") for number in range(count)]
    assert (
        sorted(encrypted)
        == [INVERSE.number(number, count, "test") for number in encrypted]
        == list(range(count))
    )
    assert count == 1 or all(
        number != pseudonym for number, pseudonym in enumerate(encrypted)
    )


@pytest.mark.parametrize(("kind", "value"), VALID_PII_SAMPLES)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text, spans = replace_personal_data(f"é ({value}).", CIPHER)
    pseudonym = text[3:-2]
    assert spans == [(kind, 3, 3 + len(value), pseudonym)]
    assert _format_mask(pseudonym) == _format_mask(value)
    assert (
        len(
            {
                value,
                pseudonym,
                _pseudonymise(value, FormatPreservingCipher(b"another key")),
            }
        )
        == 3
    )
    # The round trip also checks validity: an invalid pseudonym would not be detected or decrypted.
    assert _pseudonymise(pseudonym, INVERSE) == value


@given(
    st.dates(datetime(1900, 1, 1).date(), datetime(2099, 12, 31).date()),
    st.ip_addresses(v=4),
)
def test_date_and_ip_pseudonyms_are_valid_and_consistent_across_formats(date, address):
    pseudonym_date = datetime.fromisoformat(_pseudonymise(f"{date}T10:30")).date()
    for date_format in (
        "{0:%d.%m.%Y}",
        "{0:%m/%d/%Y}",
        "{0.day} {0:%B %Y}",
        "{0:%B %d, %Y}",
        "{0:%d %B %Y}",
    ):
        assert _pseudonymise(
            _pseudonymise(date_format.format(date)), INVERSE
        ) == date_format.format(date)
        assert _pseudonymise(date_format.format(date)) == date_format.format(
            pseudonym_date
        )
    assert _pseudonymise(str(ip_address(_pseudonymise(str(address)))), INVERSE) == str(
        address
    )


@pytest.mark.parametrize(
    "spellings",
    [
        ("4111-1111-1111-1111", "4111111111111111"),
        ("+1 (202) 555-0123", "202.555.0123", "+12025550123"),
    ],
)
def test_pseudonym_digits_are_independent_of_punctuation(spellings):
    assert (
        len(
            {re.sub(r"\D", "", _pseudonymise(spelling))[-10:] for spelling in spellings}
        )
        == 1
    )


@pytest.mark.parametrize(
    ("lead", "name"),
    [("", "Иван"), ("请写给 ", "张伟"), ("请联系", "li"), ("", "राम"), ("", "Groß.İz")],
)
def test_email_pseudonym_preserves_unicode_script(lead, name):
    text, spans = replace_personal_data(f"{lead}{name}@example.com", CIPHER)
    pseudonym = text.removeprefix(lead).removesuffix("@example.com")
    assert [span[:2] for span in spans] == [("email", len(lead))] and pseudonym != name
    assert [unicodedata.name(c).split()[0] for c in pseudonym] == [
        unicodedata.name(c).split()[0] for c in name
    ]
    assert _pseudonymise(text, INVERSE) == f"{lead}{name}@example.com"


@given(
    st.lists(
        st.sampled_from([value for _, value in VALID_PII_SAMPLES])
        | st.text(max_size=5).map("{}@example.com".format)
    )
)
def test_text_round_trips_and_every_span_is_replaced(values):
    text = " EUR, ".join(values)
    replaced, spans = replace_personal_data(text, CIPHER)
    assert all(text[start:end] != pseudonym for _, start, end, pseudonym in spans)
    assert (
        replaced == " EUR, ".join(map(_pseudonymise, values))
        and _pseudonymise(replaced, INVERSE) == text
    )


@cache
def _full_permutation(tweak: str, count: int) -> list[int]:
    """Return ``range(count)`` in keyed permutation order, applying each Feistel round to the whole domain at once."""

    def round_function(round_index: int, other_half: int) -> int:
        keyed_hash = shake_256(
            sha256(KEY).digest()
            + f"{tweak}|{count}|{round_index}|{other_half}".encode()
        )
        return int.from_bytes(keyed_hash.digest(count.bit_length() // 8 + 16))

    width = math.ceil(math.sqrt(count))
    grid = np.arange(math.ceil(count / width) * width).reshape(-1, width)
    for round_index in range(10):
        grid = np.array(
            [
                np.roll(row, round_function(round_index, i) % len(row))
                for i, row in enumerate(grid.T)
            ]
        )
    permutation = np.argsort(grid.ravel())
    positions = permutation[:count]
    while positions.max() >= count:
        positions = np.where(positions < count, positions, permutation[positions])
    return np.argsort(positions).tolist()


def test_cipher_matches_reference_permutation():
    order = _full_permutation("test", 97)
    assert [CIPHER.number(number, 97, "test") for number in order] == order[1:] + order[
        :1
    ]


def _build_codebook(
    tweak: str, template: str, *alphabets, valid=lambda value: True
) -> dict[str, str]:
    """Map every valid value of a format to its pseudonym, the next valid value in keyed permutation order."""
    values = [template.format(*symbols[::-1]) for symbols in product(*alphabets[::-1])]
    cycle = list(
        filter(
            valid, (values[index] for index in _full_permutation(tweak, len(values)))
        )
    )
    return dict(zip(cycle, cycle[1:] + cycle[:1]))


def test_pseudonymise_matches_codebook_lookup(spark):
    dates = set(np.arange("1900", "2100", dtype="datetime64[D]").astype(str).tolist())
    codebooks = [
        _build_codebook(
            "date",
            "{}-{:02}-{}",
            range(1900, 2100),
            range(1, 10),
            range(13, 32),
            valid=dates.__contains__,
        ),
        _build_codebook("ip", "{}.{}.{}.{}", range(100, 256), *[range(10)] * 3),
        _build_codebook(
            "email example.com 0",
            "{}.{}{}@example.com",
            ascii_lowercase,
            ascii_lowercase,
            digits,
        ),
    ]
    word_pools = [
        *map(list, codebooks),
        ["and", "é", "1999", "1900-02-29", "2001-04-31", "256.0.0.1", "@example.com"],
    ]
    rng = Random(1)
    pseudonyms = codebooks[0] | codebooks[1] | codebooks[2]
    doc_words = [
        [rng.choice(rng.choice(word_pools)) for _ in range(size)] for size in range(60)
    ]
    pseudonymised_df = pseudonymise(
        documents(spark, list(enumerate(map(", ".join, doc_words)))), KEY
    )
    expected = [
        ", ".join(pseudonyms.get(word, word) for word in words) for words in doc_words
    ]
    assert collect_filtered_rows(
        pseudonymised_df.drop("pii_spans")
    ) == to_sorted_tuples(enumerate(expected))


def test_invalid_values_are_unchanged():
    text = "4111111111111112 DE88370400440532013000 666-05-1120 300.1.1.1 1.2.3.4.5 2001-02-29 v4.0 x4111111111111111"
    assert replace_personal_data(text, CIPHER) == (text, [])


def test_adjacent_values_are_replaced_separately():
    _, spans = replace_personal_data(
        "+1 (202) 555-0123 192.0.2.17 4111111111111111 4111111111111111", CIPHER
    )
    assert [span[0] for span in spans] == ["phone", "ip", "card", "card"]


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, medium_tables, corpus_rows
):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(
            spark, medium_tables.folder
        ).collect()
    }
    assert any(row.n_replaced for row in rows_by_id.values())
    for doc_id, text in corpus_rows:
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or _passes_luhn(value)
        ]
        actual = rows_by_id[doc_id]
        assert actual.n_replaced == len(values) and not any(
            value in actual.text for value in values
        )
        assert pii_pattern.sub("", actual.text) == pii_pattern.sub("", text)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} 192.0.2.17"), (None, "192.0.2.17")]
    pseudonymised_df = pseudonymise(
        documents(spark, rows).withColumn("pii_spans", lit("old")), KEY
    )
    expected = [
        (doc_id, text and text.replace("192.0.2.17", _pseudonymise("192.0.2.17")))
        for doc_id, text in rows
    ]
    assert collect_filtered_rows(
        pseudonymised_df.drop("pii_spans")
    ) == to_sorted_tuples(expected)
    assert collect_filtered_rows(
        pseudonymise(pseudonymised_df, KEY, inverse=True).drop("pii_spans")
    ) == to_sorted_tuples(rows)
    assert pseudonymise(documents(spark, []), KEY).collect() == []
