import pytest
from tokenizers import Tokenizer

from ownerline.llm.byte_bpe import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="session")
def corpus_rows(medium_tables) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in medium_tables["documents"]]
