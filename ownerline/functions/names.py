"""Company name normalization and similarity."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    replace,
    sequence,
    size,
    substr,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from ownerline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Legal suffixes and conjunctions that do not help identify a company.
NAME_STOP_WORDS = (
    "ltd",
    "limited",
    "pvt",
    "private",
    "co",
    "corp",
    "corporation",
    "inc",
    "and",
)


def _normalize_nfc_batch(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so non-ASCII text goes through a pandas UDF."""
    non_ascii_text = when(octet_length(text) != F.length(text), text)
    return coalesce(
        pandas_udf(_normalize_nfc_batch, StringType())(non_ascii_text), text
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens. Periods are removed first, so ``B.V.`` is one token."""
    return regexp_extract_all(
        replace(lower(name), lit(".")), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )


def normalize_words(text: Column) -> Column:
    """Lowercase ``normalize_nfc`` output and remove punctuation and stop words. The result may be empty."""
    return array_join(
        F.filter(tokenize_name(text), lambda word: ~word.isin(*NAME_STOP_WORDS)), " "
    )


def normal_name(name: Column) -> Column:
    """Normalize a name to lowercase NFC and remove punctuation and stop words. The result may be empty."""
    return normalize_words(normalize_nfc(name))


def character_ngrams(text: Column, length: int = 3) -> Column:
    """Return the distinct character n-grams of ``length`` code points, without padding."""
    starts = sequence(lit(1), F.length(text) - length + 1)
    ngrams = transform(starts, lambda start: substr(text, start, lit(length)))
    return when(F.length(text) >= length, array_distinct(ngrams)).otherwise(array())


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)
