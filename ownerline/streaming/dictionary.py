"""Streaming job that incrementally updates the name dictionary from ownership rows."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators.dictionary import extract_name_mentions, select_preferred_pairs
from ownerline.session import pickle_module_by_value
from ownerline.streaming.job import StreamJob
from ownerline.streaming.state import merge_state_by_key

pickle_module_by_value(__name__)

ENTRIES_SCHEMA = {
    "name": "string",
    "bvd_id": "string",
    "origin": "string",
    "since_row": "bigint",
    "mentions": "bigint",
}


def _merge_pairs(pairs: list[tuple]) -> list[tuple]:
    """Aggregate one name's pairs by ID and origin, taking the minimum row number and summing the mentions."""
    merged = {}
    for bvd_id, origin, since_row, mentions in pairs:
        first_row, total_mentions = merged.get((bvd_id, origin), (since_row, 0))
        merged[bvd_id, origin] = (min(first_row, since_row), total_mentions + mentions)
    return [key + aggregates for key, aggregates in merged.items()]


class NameDictionaryJob(StreamJob):
    """Recomputes the dictionary entries for the names in each micro-batch.

    Spark's state store holds all distinct pairs for each name, because a late row with a low row number can cause its
    own pair to stop being the preferred one. Micro-batches do not read any stored table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.journal = self.table("pairs", ENTRIES_SCHEMA, ["name"])
        self.dictionary = self.table("dictionary", ENTRIES_SCHEMA, ["name"])

    def prepare(self, ownership_names: DataFrame) -> DataFrame:
        mentions = (
            extract_name_mentions(ownership_names)
            .selectExpr("* EXCEPT (row_no)", "row_no", "1L")
            .toDF(*ENTRIES_SCHEMA)
        )
        return merge_state_by_key(mentions, ["name"], _merge_pairs)

    def derive(self, batch: DataFrame, batch_id: int) -> None:
        self.dictionary.commit(select_preferred_pairs(batch), batch_id)

    def result(self) -> DataFrame:
        return self.dictionary.read()
