"""State that the enrichment jobs persist between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ownerline.operators.backlog import get_output_flags
from ownerline.operators.frames import best_row, empty_dataframe
from ownerline.operators.panel_files import with_panel_key
from ownerline.operators.remote import OUTCOME_SCHEMA
from ownerline.operators.responses import (
    outcomes_to_replies,
    replies_to_records,
    filter_stage_files,
    with_response_key,
)
from ownerline.schemas import (
    BAD_ANSWERS_SCHEMA,
    BAD_FILES_SCHEMA,
    CALL_KEY_SCHEMA,
    FILES_SCHEMA,
    FORMATTED_PANEL_SCHEMA,
    OUTCOMES_SCHEMA,
    PANEL_KEY,
    RESPONSE_KEY,
    RESPONSES_SCHEMA,
    TRACKED_FILES_SCHEMA,
    Schema,
    to_ddl,
)
from ownerline.session import prepare_session, get_task_count
from ownerline.sources.ledger import Ledger
from ownerline.sources.receipts import recover_receipts

COMMITS_PER_COMPACTION = 100

# Partition expressions for the response table. Values that are not safe folder names go to the "other" partition.
_RESPONSE_PARTITIONS = {
    **{
        name: rf"if({name} RLIKE r'\A[a-z0-9][a-z0-9.-]{{0,63}}\z', {name}, 'other')"
        for name in ("stage", "model")
    },
    "bvd_id": "pmod(hash(bvd_id), 16)",
}


class Workspace:
    """A folder containing the tables for responses, panels, rejected answers and run outcomes.

    Existing folders with one file per response or panel can be supplied as a read-only base layer through
    ``response_files`` and ``panel_files``. These files count as stored regardless of their content. The latest version
    of a response is the current one, whether it comes from a file or from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        response_files: DataFrame | None = None,
        panel_files: DataFrame | None = None,
    ):
        self.spark = prepare_session(spark)
        self.folder = folder
        self.run_no: int | None = None
        self.response_files = (
            empty_dataframe(spark, FILES_SCHEMA)
            if response_files is None
            else response_files
        )
        self.panel_files = (
            empty_dataframe(spark, FILES_SCHEMA) if panel_files is None else panel_files
        )
        self.responses = Ledger(
            spark,
            f"{folder}/responses",
            RESPONSES_SCHEMA,
            partitions=_RESPONSE_PARTITIONS,
        )
        self.receipts_folder = f"{folder}/receipts"
        self.rejected_files = self.table("rejected_files", BAD_FILES_SCHEMA)
        self.tracked_files = self.table(
            "tracked_files", TRACKED_FILES_SCHEMA, RESPONSE_KEY
        )
        self.panels = self.table("panels", FORMATTED_PANEL_SCHEMA, PANEL_KEY)
        # Every processed answer is recorded with its timestamp. A valid answer's row clears any earlier rejection.
        rejects_schema = {**BAD_ANSWERS_SCHEMA, "saved_at": "timestamp_ntz"}
        self.rejects = Ledger(
            spark,
            f"{folder}/rejected_answers",
            rejects_schema,
            PANEL_KEY,
            shown="reason IS NOT NULL",
        )
        self.outcomes = self.table("outcomes", OUTCOMES_SCHEMA, PANEL_KEY)

    def table(self, name: str, schema: Schema, keys: list[str] | None = None) -> Ledger:
        return Ledger(self.spark, f"{self.folder}/{name}", schema, keys)

    def begin_run(self) -> None:
        """Recover uncommitted replies from an interrupted run, compact small commits, and assign the next ``run_no``."""
        recover_receipts(
            self.spark,
            self.receipts_folder,
            f"{to_ddl(CALL_KEY_SCHEMA)}, {OUTCOME_SCHEMA}",
            self._store_missing,
        )
        for table in (
            self.responses,
            self.panels,
            self.rejects,
            self.outcomes,
            self.tracked_files,
        ):
            table.compact(beyond=COMMITS_PER_COMPACTION)
        self.run_no = self.responses.next_number()

    def _store_missing(self, receipts: DataFrame) -> None:
        existing = self.responses.read(matching=receipts.select(*RESPONSE_KEY))
        missing = receipts.join(existing, list(CALL_KEY_SCHEMA), "left_anti")
        self.responses.commit(replies_to_records(outcomes_to_replies(missing)))

    def replies(
        self, targets: DataFrame | None = None, **partition_filters: str
    ) -> DataFrame:
        """Return successful replies with their ``commit_no``, excluding those invalidated by a file deletion.

        ``targets`` (companies and models) and ``partition_filters`` (such as ``stage``) enable partition pruning.
        """
        target_keys = None if targets is None else targets.select(*PANEL_KEY)
        replies = self.responses.history(
            matching=target_keys, **partition_filters
        ).where("error IS NULL")
        if self.tracked_files.next_number() == 0:
            return replies
        tombstones = (
            self.tracked_files.read().select(*RESPONSE_KEY, "withdrawn_before").dropna()
        )
        active_replies = replies.join(tombstones, RESPONSE_KEY, "left").where(
            "commit_no >= coalesce(withdrawn_before, 0)"
        )
        return active_replies.drop("withdrawn_before")

    def outputs(self) -> DataFrame:
        """Return which stages have stored output for each company and model, without reading any content."""
        replies = self.replies().select(*RESPONSE_KEY)
        return get_output_flags(
            with_response_key(self.response_files)
            .select(*RESPONSE_KEY)
            .unionByName(replies),
            with_panel_key(self.panel_files)
            .select(*PANEL_KEY)
            .unionByName(self.panels.history().select(*PANEL_KEY)),
        )

    def current_responses(
        self, stage: str, targets: DataFrame | None = None, model: str | None = None
    ) -> DataFrame:
        """Return the latest ``content`` and ``saved_at`` per company and model for one stage.

        Optionally filter to the companies and models in ``targets``, or to a single ``model``.
        """
        columns = [*RESPONSE_KEY, "saved_at", "content"]
        partition_filters = {"stage": stage}
        files = (
            filter_stage_files(self.response_files, stage)
            .withColumnRenamed("modified_at", "saved_at")
            .select(*columns)
        )
        if model is not None:
            files = files.where(col("model") == model)
            partition_filters = partition_filters | {"model": model}
        if targets is not None:
            files = files.join(targets.select(*PANEL_KEY), PANEL_KEY, "left_semi")
        elif self.responses.next_number() == 0:
            return files
        replies = self.replies(targets, **partition_filters).select(
            *columns, "commit_no"
        )
        versions = files.selectExpr(*columns, "-1L AS commit_no").unionByName(replies)
        # Partition by company: it is the downstream join key, and each has at most one version per model and commit.
        # The partition count is fixed to preserve parallelism for the parsing that follows.
        repartitioned = versions.repartition(get_task_count(self.spark), "bvd_id")
        return best_row(
            repartitioned, RESPONSE_KEY, struct("saved_at", "commit_no")
        ).select(*columns)
