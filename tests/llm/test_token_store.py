import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from ownerline.llm import queries
from ownerline.llm.byte_bpe import resolve_tokenizer_path
from ownerline.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, to_sorted_tuples
from tests.support import collect_tuples


def _encode_with_eos(tokenizer, text: str | None, end_id: int = 2) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def test_stored_tokens_match_reference_tokenizer(
    spark, medium_tables, corpus_rows, tokenizer
):
    encoded = [
        (doc_id, _encode_with_eos(tokenizer, text))
        for doc_id, text in sorted(corpus_rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert collect_tuples(queries.stored_tokens(spark, medium_tables.folder)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_short_document_is_stored_as_one_dictionary_compressed_frame(
    spark, tokenizer, tmp_path
):
    rows = [(doc_id, generate_prose(doc_id, 15)) for doc_id in range(600)]
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(),
        end_id=2,
        dictionary_bytes=8192,
    )
    index = {
        entry["doc_id"]: entry
        for entry in pq.read_table(tmp_path / "index").to_pylist()
    }
    entry = index[345]
    ids = _encode_with_eos(tokenizer, rows[345][1])

    frame = (tmp_path / "frames" / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    assert (
        zstandard.ZstdDecompressor(dictionary).decompress(frame)
        == np.array(ids, "<u2").tobytes()
    )
    assert collect_tuples(
        read_token_store(spark, str(tmp_path), "doc_id = 345"), "ids"
    ) == [(ids,)]
    size_without_dictionary = sum(
        len(
            zstandard.compress(
                np.array(_encode_with_eos(tokenizer, text), "<u2").tobytes()
            )
        )
        for _, text in rows
    )
    assert (
        sum(entry["length"] for entry in index.values())
        < 0.85 * size_without_dictionary
    )
    assert sorted(index) == sorted(
        index, key=lambda doc_id: (index[doc_id]["file"], index[doc_id]["offset"])
    )

    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, rows), str(tmp_path), resolve_tokenizer_path(), end_id=2
        )
    (tmp_path / ".dictionary.zstd.crc").unlink()
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "one", "empty"]
)
def test_handles_edge_case_rows_and_end_id_over_16_bits(
    spark, tokenizer, tmp_path, rows
):
    write_token_store(
        documents(spark, rows), str(tmp_path), resolve_tokenizer_path(), end_id=70_000
    )
    stored = collect_tuples(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert to_sorted_tuples(row[1:] for row in stored) == to_sorted_tuples(
        (doc_id, _encode_with_eos(tokenizer, text, 70_000)) for doc_id, text in rows
    )
    assert [row[0] for row in stored] == list(
        accumulate((len(row[2]) for row in stored), initial=0)
    )[:-1]
    assert [row[1] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
