"""Queries that run the corpus operators with production settings, given a Spark session and an input directory.

Texts, spans and token IDs are reduced to counts and digests, so that two runs are cheap to compare.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, lpad

from ownerline.llm import quality
from ownerline.llm.byte_bpe import ID_TYPE, resolve_tokenizer_path
from ownerline.llm.chunk_reuse import encode_documents
from ownerline.llm.decontamination import contamination_report
from ownerline.llm.exact_dedup import find_exact_duplicates
from ownerline.llm.near_dedup import find_near_duplicates
from ownerline.llm.pseudonyms import pseudonymise
from ownerline.llm.sharding import assign_shards
from ownerline.llm.substring_dedup import PASSAGE_WORDS, remove_repeated_strings
from ownerline.llm.tasks import small_batches
from ownerline.llm.token_store import read_token_store, write_token_store
from ownerline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_examples_by_rules,
)
from ownerline.llm.whitening import (
    fit_whitening,
    quantise_embeddings,
    scaled_squared_distance,
)
from ownerline.sources import storage
from ownerline.sources.scratch import materialize, new_scratch_path
from ownerline.sources.tables import table_path

log = logging.getLogger(__name__)

SHARDS = 24
END_ID = 2
WHITENED_COMPONENTS = 4
# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.ownerline.pseudonyms.secret"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_RECORD_HEADER_BYTES = 8
_PUBLIC_DEMO_KEY = "a public key for rehearsals, which protects nothing"
_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels. A fixed third of the documents is held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {_HOLDOUT_CONDITION}"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    statistics = materialize(
        quality.document_statistics(read_corpus_table(spark, data_dir))
    )
    model = quality.fit_quality_model(statistics, read_training_labels(spark, data_dir))
    scores = quality.quality_scores(statistics, model)
    return scores.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms. Anyone can reverse them unless ``PSEUDONYM_KEY_SETTING`` is set."""
    if (
        key := spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_DEMO_KEY)
    ) == _PUBLIC_DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised = pseudonymise(read_corpus_table(spark, data_dir), key.encode())
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(pii_spans)) AS n_replaced", "pii_spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalised text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(body) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY body)
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by a seeded shuffle. ``law`` is the balancing rule: equal row counts."""
    body_expr = "binary(coalesce(text, ''))"
    records = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        f"length({body_expr}) + {_RECORD_HEADER_BYTES}L AS size",
        f"crc32({body_expr}) AS text_crc32",
    )
    return assign_shards(materialize(records), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token IDs and decoded text."""
    with small_batches(spark):
        digests = encode_documents(
            read_corpus_table(spark, data_dir),
            resolve_tokenizer_path(),
            round_trip=True,
        ).selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
        return materialize(digests)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to the model.

    The model is trained on the ``url_labels`` table if it exists, and otherwise on URLs labelled by the rules.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    has_labels = storage.exists(spark, table_path(data_dir, "url_labels"))
    labelled = (
        read_corpus_table(spark, data_dir, "url_labels")
        if has_labels
        else label_examples_by_rules(pages, URL_RULES)
    )
    return classify_urls(pages, fit_url_model(labelled), URL_RULES)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir), store_path, resolve_tokenizer_path(), END_ID
    )
    return read_token_store(spark, store_path, packed=True).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component of near duplicates."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading whitened components of each valid embedding, fitted on the distinct quantised vectors."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = model.join_back(
        vectors.withColumn(
            "deviation", scaled_squared_distance(col("embedding"), model.moments)
        )
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        expr(f"{model.moments.weight}L AS n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error()).alias("identity_error"),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining bytes.

    Repeated passages of at least ``PASSAGE_WORDS`` words are also reported, even if they have too few bytes to remove.
    """
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(passages) > 0 AS has_repeated_passage",
        "aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start) AS n_repeated_words",
    )
