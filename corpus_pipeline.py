"""Turn raw documents into training token IDs: quality filtering, deduplication, decontamination and tokenization.

Every stage takes a session, the previous stage's output, and the input table directory. The four filters return rows
unchanged, including any extra columns. Null texts are treated as empty, and long texts are never truncated. Rows with
a null ``doc_id`` rank last among duplicates, identical rows are reduced to one, and every stage accepts an empty
table.
"""

from pyspark.sql import DataFrame, SparkSession

from ownerline.llm.byte_bpe import resolve_tokenizer_path
from ownerline.llm.chunk_reuse import encode_documents
from ownerline.llm.decontamination import drop_contaminated
from ownerline.llm.exact_dedup import drop_exact_duplicates
from ownerline.llm.near_dedup import drop_near_duplicates
from ownerline.llm.quality import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from ownerline.llm.queries import read_corpus_table, read_training_labels
from ownerline.llm.tasks import small_batches, use_small_batches
from ownerline.sources.scratch import MaterializedTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs,
        fit_quality_model(
            document_statistics(docs), read_training_labels(spark, sf_dir)
        ),
    )


def keep_first_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates after whitespace normalization, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_first_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text and return ``doc_id``, ``n_tokens``, token ``ids`` and a hash of the decoded text.

    The result is evaluated lazily, so a session with no configured batch size keeps the small one set here.
    ``run`` restores the setting.
    """
    use_small_batches(spark)
    encoded_df = encode_documents(docs, resolve_tokenizer_path(), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_first_of_equal_texts),
    ("simhash_near_dedup", keep_first_of_similar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        with small_batches(spark):
            stage_table = MaterializedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.frame
        previous_table = stage_table
    return docs
