import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ownerline.llm import queries
from ownerline.llm.byte_bpe import ByteBpe, read_tokenizer_json, resolve_tokenizer_path
from ownerline.llm.chunk_reuse import (
    chunk_places,
    content_defined_chunks,
    decode_documents,
    encode_documents,
    encode_with_chunks,
    find_repeated_chunks,
    encode_shared_chunks,
)
from ownerline.llm.tasks import cache_per_worker
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    to_sorted_tuples,
)

# Fragments covering every split boundary of the tokenizer's regex, plus near misses.
_TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x7f",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
    "\u180e",
    "'",
    "'s",
    "'ll",
    "s",
    "the",
    "ing",
    "A",
    "é",
    "à",
    "ß",
    "漢",
    "\U0001f600",
    "1",
    "2024",
    ".",
    ",",
    "!!",
    "_",
    "<",
    "|",
    "<|endoftext|>",
    "endoftext",
    "aaaaaaaa",
    "\0",
]
TEXTS = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=120).map("".join)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(read_tokenizer_json(resolve_tokenizer_path()))


def _encode_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@examples(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(bpe, tokenizer, texts):
    encoded = bpe.encode_all(texts)
    assert [ids.tolist() for ids in encoded] == [
        _encode_ids(tokenizer, text) for text in texts
    ]
    assert list(map(bpe.decode, encoded)) == texts


@examples(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), min_size=40, max_size=150).map("".join),
    st.integers(1, 3),
)
def test_encoding_is_exact_across_chunk_boundaries(bpe, tokenizer, text, stride):
    bounds = list(
        pairwise(accumulate(map(len, content_defined_chunks(text, 16)), initial=0))
    )[::stride]
    shared_chunks = [
        (start, end, bpe.encode_all([text[start:end]])[0].tobytes())
        for start, end in bounds
    ]
    assert next(
        encode_with_chunks(bpe, [text], [shared_chunks])
    ).tolist() == _encode_ids(tokenizer, text)


@examples(max_examples=300, deadline=None)
@given(TEXTS | st.text(), st.integers(1, 9))
def test_piecewise_encoding_matches_reference_tokenizer(
    bpe, tokenizer, text, piece_chars
):
    assert bpe.encode(text, piece_chars) == _encode_ids(tokenizer, text)


@pytest.mark.parametrize("unit", ["漢字の文です。\n", "QmFzZTY0"])
def test_text_without_spaces_is_split_into_bounded_pieces(bpe, tokenizer, unit):
    text = unit * 6000
    assert max(map(len, bpe.pieces(text, 1000))) <= 1000 + len(unit)
    assert bpe.encode_all([text])[0].tolist() == _encode_ids(tokenizer, text)


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=20))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, tokenizer, ids):
    assert bpe.decode(np.array(ids, np.int32)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_content_defined_chunking_is_shift_resistant():
    original, shifted = (
        list(content_defined_chunks(prefix + LONG_TEXT))
        for prefix in ("", "Another start. ")
    )
    assert "".join(original) == LONG_TEXT
    assert (
        len(set(original) - set(shifted)) <= 2
        and 400 < len(LONG_TEXT) / len(original) < 640
    )


def test_reuses_precomputed_ids_for_shared_chunks(bpe):
    text = generate_prose(1, 600)
    chunk = max(content_defined_chunks(text), key=len)
    # Replace the stored chunk's middle token with a sentinel of the same byte length. It must appear in the output.
    ids = np.array(bpe.encode(chunk), bpe.id_type)
    ids[len(ids) // 2] = sentinel_id = np.flatnonzero(
        bpe.token_bytes == bpe.token_bytes[ids[len(ids) // 2]]
    )[-1]
    assert sentinel_id not in bpe.encode(text)
    start = text.index(chunk)
    assert sentinel_id in next(
        encode_with_chunks(bpe, [text], [[(start, start + len(chunk), ids.tobytes())]])
    )


def test_encodes_only_repeated_chunks_once_each(spark, bpe):
    passage = generate_prose(1, 3000)
    rows = [
        (doc_id, generate_prose(10 + doc_id, 500) + passage) for doc_id in range(4)
    ] + [(4, generate_prose(2, 900) * 2)]
    texts_df = documents(spark, rows).selectExpr("doc_id AS row_key", "text")
    worker_bpe = cache_per_worker(
        spark, ByteBpe, read_tokenizer_json(resolve_tokenizer_path())
    )
    encoded = encode_shared_chunks(
        texts_df, find_repeated_chunks(texts_df, 512).frame, worker_bpe
    ).collect()
    counts = Counter(
        text[start:end] for _, text in rows for _, start, end in chunk_places(text)
    )
    decoded = [bpe.decode(np.frombuffer(row.ids, bpe.id_type)) for row in encoded]
    assert sorted(decoded) == sorted(
        chunk for chunk, count in counts.items() if count > 1
    )


def test_token_digests_match_reference_tokenizer(
    spark, medium_tables, corpus_rows, tokenizer
):
    def compute_digests(text: str) -> tuple:
        ids = _encode_ids(tokenizer, text)
        payloads = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in corpus_rows]
    assert to_sorted_tuples(
        queries.token_digests(spark, medium_tables.folder).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows(spark, tokenizer):
    unspaced = generate_prose(3, 3000).replace(" ", "")
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"Again: {LONG_TEXT}"),
        (21, unspaced),
        (22, unspaced),
    ]
    encoded_df = encode_documents(documents(spark, rows), resolve_tokenizer_path())
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(
        (doc_id, _encode_ids(tokenizer, text)) for doc_id, text in rows
    )
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path())
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        encode_documents(documents(spark, []), resolve_tokenizer_path()).collect() == []
    )


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65])], "doc_id int, ids array<int>"
    )
    assert to_sorted_tuples(
        decode_documents(encoded_df, resolve_tokenizer_path()).collect()
    ) == [(1, ""), (2, "ab")]
    assert (
        decode_documents(
            encoded_df.selectExpr("*", "1 AS text").limit(0), resolve_tokenizer_path()
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))
