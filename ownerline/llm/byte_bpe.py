"""A caching wrapper for byte-level BPE tokenizers from the ``tokenizers`` library that encodes each distinct word once.

The pre-tokenizer regex has no lookbehind and never extends a match from a non-whitespace character into a space.
A space after a non-whitespace character is therefore a *word start*: the text on either side can be encoded
independently with the same result. Tokenizers that violate this invariant are rejected.
"""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<i4")
WORD_START = re.compile(r" (?<=\S )")
# The library uses hundreds of bytes per token, so long texts are encoded in chunks of about this many characters.
PIECE_CHARS = 1 << 14

# Limits of the per-worker word cache. Uncached words are re-encoded when they recur.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 48
# Latin and Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7]|[\xc4\xc5\xd0\xd1].)+")
_AFTER_LETTER = re.compile(r"[\W\d](?<=[^\W\d_].)", re.DOTALL)
_LETTER_LEAD_BYTES = "\xc3\xc4\xc5\xd0\xd1"
_SYMBOL_CONTINUATION_BYTES = "\x97\xb7"
# The first and second-to-last UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = "\xc2\xe1\xe2\xe3"
_UNICODE_SPACE_BYTES = "\x80\x81\x9a\xc2"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read and validate a tokenizer's JSON. The text is shipped with the job, so executors do not need the file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    has_unsafe_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch("(?=.*[^A-Za-z])[!-~]+", token["content"])
        for token in config.get("added_tokens", ())
    )
    if not is_byte_level or alters_text or alters_tokens or has_unsafe_added_tokens:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: printable Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    placeholders = map(chr, count(256))
    return "".join(
        chr(byte) if byte != 32 and chr(byte).isprintable() else next(placeholders)
        for byte in range(256)
    )


def _binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class ByteBpe:
    """Tokenizer that encodes without adding special tokens, truncating or padding, and keeps special tokens on decode.

    ``cache_size`` trades memory (about 150 bytes per word) for speed and does not affect the token IDs.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = _WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        vocabulary = self._tokenizer.get_vocab()
        unicode_to_byte = dict(zip(map(ord, self._alphabet), range(256)))
        id_to_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        # Store IDs in the narrowest dtype that fits, which halves their memory use on each worker.
        self.id_type = np.min_scalar_type(max(len(id_to_bytes) - 1, 1 << 8))
        self.token_bytes = np.array([len(raw_token) for raw_token in id_to_bytes])
        self._spellings = pa.array([*id_to_bytes, b""], pa.large_binary())
        self._special = set(
            "".join(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._marks = "".join(set(string.punctuation) - self._special)
        self._known: dict[bytes, bytes] = {}
        self._remembered_words = cache_size

    def encode(self, text: str, chunk_size: int = PIECE_CHARS) -> list[int]:
        ids = []
        for chunk in self.pieces(text, chunk_size):
            ids += self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return ids

    def pieces(self, text: str, chunk_size: int) -> Iterator[str]:
        """Split text into chunks that can be encoded independently, even if it has no spaces (e.g. Chinese or Base64).

        Chunks end at a pre-tokenizer boundary after a letter, and never inside a special token.
        """
        start, search_pos = 0, chunk_size
        while match := _AFTER_LETTER.search(text, search_pos):
            boundary, search_pos = match.span()
            is_boundary = (
                len(
                    self._tokenizer.pre_tokenizer.pre_tokenize_str(
                        text[boundary - 1 : search_pos]
                    )
                )
                == 2
            )
            if is_boundary and match[0] not in self._special:
                yield text[start:boundary]
                start = boundary
                search_pos = boundary + chunk_size
        yield text[start:]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Encode a batch of texts. Returns the same IDs as calling ``encode`` on each, but is several times faster."""
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_offsets = _offsets([len(utf8_text) for utf8_text in utf8_texts])
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct_words), pa.large_binary()).take(
            words.indices
        )
        _, offsets, ids = packed.buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(boundaries, text_offsets)
        ].tolist()
        return [
            np.frombuffer(ids[start:stop], self.id_type)
            for start, stop in pairwise(id_offsets)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. Out-of-vocabulary IDs are skipped and invalid UTF-8 is replaced with U+FFFD."""
        tokens = self._spellings.take(
            np.minimum(ids.astype(np.uint32), len(self.token_bytes))
        )
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, marking guaranteed pre-tokenizer boundaries.

        These fall before a space or newline that follows a non-whitespace character, between a letter and punctuation,
        and between a single newline and a non-whitespace character.
        """
        padded = b"\0\0" + data + b"\0"

        def is_in(byte_set: str) -> np.ndarray:
            return np.frombuffer(
                padded.translate(bytes(chr(byte) in byte_set for byte in range(256))),
                bool,
            )

        byte_values = np.frombuffer(padded, np.uint8)
        starts_non_space = (byte_values > 0x20) & ~is_in(_UNICODE_SPACE_LEAD_BYTES)
        ends_non_space = byte_values > 0x20
        ends_non_space[1:] &= ~is_in(_UNICODE_SPACE_BYTES)[:-1]
        ends_letter = (
            is_in(_LETTER_LEAD_BYTES)[:-2] & ~is_in(_SYMBOL_CONTINUATION_BYTES)[1:-1]
        )
        ends_letter |= is_in(string.ascii_letters)[1:-1]
        is_newline = byte_values == 0x0A
        is_space_or_newline = is_newline | (byte_values == 0x20)
        is_word_end = (
            ends_non_space[1:-1] & is_space_or_newline[2:]
            | ends_letter & is_in(self._marks)[2:]
        )
        return (
            is_word_end | ends_non_space[:-2] & is_newline[1:-1] & starts_non_space[2:]
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._remembered_words:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._known) > 0.8 * self._remembered_words:
                self._known.popitem()
        return [
            cached or self._learned(word)
            for word, cached in zip(words, map(self._known.get, words))
        ]

    def _learned(self, word: bytes) -> bytes:
        """Encode an uncached word to packed IDs. Plain words skip pre-tokenization, which costs more than the BPE merges."""
        if _PLAIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", self._alphabet)[0]
                )
            ]
        else:
            ids = self.encode(word.decode())
        packed = array(self.id_type.char, ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed
        return packed
