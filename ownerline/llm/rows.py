"""Helpers for keying, filtering, deduplicating and numbering document rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ownerline.sources.scratch import MaterializedTable

# Maximum Bloom filter size in 64-bit words. With more than one key per bit, most rows would pass the filter.
PREFILTER_WORDS = 1 << 20


def row_key(docs: DataFrame) -> Column:
    """Build a composite key from ID and text that distinguishes rows even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``, nulls last, and then by a hash of the text.
    """
    return struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].alias("doc_id"),
        xxhash64(coalesce(docs["text"], lit(""))).alias("text_hash"),
    )


def sifted(
    table: DataFrame,
    own: Column,
    keys: DataFrame,
    key_count: int,
    words: int = PREFILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches and definite non-matches of join key ``own`` in single-column ``keys``.

    Uses a broadcast Bloom filter, so no text is shuffled and a later join only has to shuffle the possible matches.
    The broadcast has at most ``words`` rows of two integers, regardless of the number of keys.
    """
    if key_count > 64 * words:
        return table, table.limit(0)

    def word_index(key: Column) -> Column:
        return pmod(xxhash64(key), words)

    def bitmask(key: Column) -> Column:
        bit_a, bit_b = (
            call_function("shiftleft", expr("1L"), pmod(F.hash(lit(n), key), 64))
            for n in (1, 2)
        )
        return bit_a.bitwiseOR(bit_b)

    bloom = broadcast(
        keys.groupBy(word_index(keys[0]).alias("word_no")).agg(
            bit_or(bitmask(keys[0])).alias("bits")
        )
    )
    might_contain = (word_index(own) == bloom["word_no"]) & (
        bloom["bits"].bitwiseAND(bitmask(own)) == bitmask(own)
    )
    return table.join(bloom, might_contain, "left_semi"), table.join(
        bloom, might_contain, "left_anti"
    )


def prefilter_by_keys(
    docs: DataFrame, keys: DataFrame, key_count: int, words: int = PREFILTER_WORDS
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys``, possibly with false positives."""
    return sifted(docs, row_key(docs), keys.select("row_key"), key_count, words)[0]


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``row_key`` marked ``kept``. ``copies`` is the key's row count.

    Documents are joined only to keys with rows to drop. If there are few, Spark broadcasts them and shuffles no text.
    """
    affected_keys = keys.where("NOT kept OR copies > 1").select("row_key", "kept")
    affected = MaterializedTable(affected_keys, repeated="count_if(kept)")
    unaffected_docs = docs.join(
        affected.frame, row_key(docs) == affected.frame["row_key"], "left_anti"
    )
    if not affected.measured["repeated"]:
        return unaffected_docs
    duplicate_keys = affected.frame.where("kept")
    duplicate_docs = docs.join(
        duplicate_keys, row_key(docs) == duplicate_keys["row_key"], "left_semi"
    )
    packed = duplicate_docs.select(
        row_key(duplicate_docs).alias("row_key"), struct("*").alias("whole")
    )
    deduplicated = packed.groupBy("row_key").agg(
        expr("min_by(whole, xxhash64(to_json(whole))) AS whole")
    )
    return unaffected_docs.union(deduplicated.select("whole.*"))


def with_partition_offsets(table: DataFrame, amount: Column) -> DataFrame:
    """Add ``part_offset``: the sum of ``amount`` over all rows with a lower ``part_no``.

    ``part_no`` is a shuffle partition ID, so the window and the broadcast handle only one row per partition.
    """
    totals = table.groupBy("part_no").agg(F.sum(amount).alias("amount"))
    preceding = Window.orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part_no",
        coalesce(F.sum("amount").over(preceding), lit(0)).alias("part_offset"),
    )
    return table.join(broadcast(offsets), "part_no")
