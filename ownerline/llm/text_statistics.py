"""Language-independent text statistics covering length, character classes and repetition."""

import unicodedata
from collections import Counter
from math import log1p

import numpy as np
import zstandard
from pyspark.sql import Column

from ownerline.llm.tasks import map_text_slices, split_segments

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "blank",
    "prose_mark",
    "symbol",
)
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿、。"
_SENTENCE_ENDS = tuple('.?!"”。')

STATISTICS = (
    "log_characters",
    "log_word_length",
    "log_line_length",
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "short_word_share",
    "commonest_word_share",
    "repeated_word_share",
    "repeated_line_share",
    "finished_line_share",
    "compressed_share",
)

_SHORT_WORD_LENGTH = 3


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper_case" if category == "Lu" else "lower_case"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "blank"
    return "prose_mark" if character in _PROSE_PUNCTUATION else "symbol"


def _compute_statistics(
    text: str, class_lookup: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Compute ``STATISTICS`` for one text. Long texts are segmented, with repetition counted across all segments."""
    class_counts = np.zeros(len(_CHARACTER_CLASSES))
    word_freqs = Counter()
    for segment in split_segments(text):
        code_points = np.frombuffer(segment.encode("utf-32-le"), np.uint32)
        class_counts += np.bincount(
            class_lookup.take(code_points, mode="clip"),
            minlength=len(_CHARACTER_CLASSES),
        )
        word_freqs.update(segment.split())
    line_freqs = Counter(filter(None, map(str.strip, text.splitlines())))
    word_count = max(word_freqs.total(), 1)
    line_count = max(line_freqs.total(), 1)
    text_bytes = text.encode()
    return [
        log1p(len(text)),
        log1p(
            (len(text) - class_counts[_CHARACTER_CLASSES.index("blank")]) / word_count
        ),
        log1p(len(text) / line_count),
        *(class_counts / max(len(text), 1)).tolist(),
        sum(
            [
                count
                for word, count in word_freqs.items()
                if len(word) <= _SHORT_WORD_LENGTH
            ]
        )
        / word_count,
        (max(word_freqs.values(), default=1) - 1) / word_count,
        (word_freqs.total() - len(word_freqs)) / word_count,
        (line_freqs.total() - len(line_freqs)) / line_count,
        sum(
            [
                count
                for line, count in line_freqs.items()
                if line.endswith(_SENTENCE_ENDS)
            ]
        )
        / line_count,
        min(len(compressor.compress(text_bytes)), len(text_bytes))
        / max(len(text_bytes), 1),
    ]


def compute_text_statistics(text_col: Column | str = "text") -> Column:
    """Return an array column with the ``STATISTICS`` of each full text. Null or empty texts yield all zeros."""
    # Characters outside the Basic Multilingual Plane (mostly emoji) are clipped to its last code point, a symbol.
    class_lookup = np.array(
        [
            _CHARACTER_CLASSES.index(_character_class(chr(code)))
            for code in range(1 << 16)
        ],
        np.uint8,
    )

    def compute_batch(texts: list[str]) -> list[list[float]]:
        compressor = zstandard.ZstdCompressor(level=1)
        return [_compute_statistics(text, class_lookup, compressor) for text in texts]

    return map_text_slices(compute_batch, "array<double>", text_col)
