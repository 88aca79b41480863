"""Streaming jobs that incrementally update panels from model answers and company files."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ownerline.operators.answers import parse_answers
from ownerline.operators.dictionary import build_name_dictionary
from ownerline.operators.frames import best_row
from ownerline.operators.master import first_names
from ownerline.operators.panel import (
    attach_registry_name,
    format_answers,
    clear_accepted_content,
)
from ownerline.operators.panel_files import malformed_files, parse_files, get_valid_rows
from ownerline.operators.responses import call_log_to_replies, replies_to_records
from ownerline.schemas import (
    ANSWER_SCHEMA,
    BAD_ANSWERS_SCHEMA,
    BAD_FILES_SCHEMA,
    FILE_ROWS_SCHEMA,
    FORMATTED_PANEL_SCHEMA,
    PANEL_KEY,
    to_ddl,
)
from ownerline.session import run_concurrently
from ownerline.settings import STRUCTURING_STAGE, DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import materialize
from ownerline.streaming.job import StreamJob

DECODED_ANSWERS_SCHEMA = {
    "call_id": "bigint",
    **BAD_ANSWERS_SCHEMA,
    "rows": f"array<struct<{to_ddl(ANSWER_SCHEMA).lower()}>>",
}
CALL_PANELS_SCHEMA = {"model": "string", "call_id": "bigint", **FORMATTED_PANEL_SCHEMA}
_COUNT_COLUMNS = ["files", "panel_rows", "companies", "owned_rows", "resolved_rows"]
PANEL_TOTALS_SCHEMA = {
    "model": "string",
    "year": "int",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


class FormatPanelsJob(StreamJob):
    """Builds each company's panel from its latest valid structuring answer (by call ID).

    Spark's state store holds that answer, so micro-batches do not read any stored panel.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        firm_years: DataFrame,
        ownership_names: DataFrame,
        study: StudyConfig = DEFAULT_STUDY,
    ):
        super().__init__(spark, base_dir)
        self.firm_years = firm_years
        self.ownership_names = ownership_names
        self.study = study
        self.journal = self.table(
            "answers", {**DECODED_ANSWERS_SCHEMA, "company_name_orbis": "string"}
        )
        self.panels = self.table("panels", CALL_PANELS_SCHEMA, PANEL_KEY)
        self.rejects = self.table(
            "rejected_answers", {"call_id": "bigint", **BAD_ANSWERS_SCHEMA}
        )

    @cached_property
    def _lookups(self) -> list[DataFrame]:
        """The registry names and the name dictionary, materialized once because their source tables are static."""
        tables = (
            first_names(self.firm_years),
            build_name_dictionary(self.ownership_names),
        )
        return run_concurrently(
            self.spark, *[partial(materialize, table) for table in tables]
        )

    def prepare(self, model_calls: DataFrame) -> DataFrame:
        successful_calls = model_calls.where(
            (col("stage") == STRUCTURING_STAGE) & col("error").isNull()
        )
        responses = replies_to_records(
            call_log_to_replies(successful_calls.dropDuplicates(["call_id"]))
        )
        answers = clear_accepted_content(
            parse_answers(responses.select("call_id", *PANEL_KEY, "content"))
        )
        enriched = attach_registry_name(answers, self._lookups[0])
        # Each rejected answer gets its own group, so it is emitted exactly once.
        keyed_answers = enriched.selectExpr(
            "*", "if(reason IS NULL, NULL, call_id) AS rejected_call"
        )
        return best_row(keyed_answers, [*PANEL_KEY, "rejected_call"], "call_id")

    def derive(self, batch: DataFrame, batch_id: int) -> None:
        panels = format_answers(batch, self._lookups[1], self.study, carry=("call_id",))
        run_concurrently(
            self.spark,
            lambda: self.panels.commit(panels, batch_id),
            lambda: self.rejects.commit(batch.where("reason IS NOT NULL"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.panels.read()


class ConsolidatePanelsJob(StreamJob):
    """Appends each company file to the consolidated panel once and maintains running totals per model and year.

    Spark's state store tracks the files and company-years seen so far, so micro-batches read only the totals table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.journal = self.table(
            "parsed_files",
            {
                "model": "string",
                **BAD_FILES_SCHEMA,
                **FILE_ROWS_SCHEMA,
                "is_new": "boolean",
            },
        )
        self.quarantine = self.table("malformed_files", BAD_FILES_SCHEMA)
        self.totals = self.table("totals", PANEL_TOTALS_SCHEMA)

    def prepare(self, panel_files: DataFrame) -> DataFrame:
        """Return the parsed rows, plus an ``is_new`` marker row for the first occurrence of each (model, year, company)."""
        parsed_rows = parse_files(panel_files.dropDuplicates(["file_name"])).fillna(
            "unknown", ["model"]
        )
        new_keys = (
            parsed_rows.where("bvd_id IS NOT NULL")
            .select("model", "year", "bvd_id")
            .dropDuplicates()
        )
        data_rows = parsed_rows.withColumn("is_new", lit(False))
        return data_rows.unionByName(
            new_keys.withColumn("is_new", lit(True)), allowMissingColumns=True
        )

    def derive(self, batch: DataFrame, batch_id: int) -> None:
        group_columns, new_keys, batch = (
            ["model", "year"],
            batch.where("is_new"),
            batch.where("NOT is_new"),
        )
        batch_counts = (
            batch.where("row_pos IS NOT NULL")
            .groupBy(*group_columns)
            .agg(
                expr("count(DISTINCT file_name) AS files"),
                expr("count(*) AS panel_rows"),
                expr("count(parent_company_name_orbis) AS owned_rows"),
                expr(
                    "count(parent_company_name_orbis, parent_bvd_id) AS resolved_rows"
                ),
            )
        )
        partial_counts = self.totals.read(until=batch_id)
        for increment in (
            batch_counts,
            new_keys.selectExpr(*group_columns, "1L AS companies"),
        ):
            partial_counts = partial_counts.unionByName(
                increment, allowMissingColumns=True
            )
        totals = partial_counts.groupBy(*group_columns).agg(
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.commit(totals, batch_id, snapshot=True),
            lambda: self.quarantine.commit(malformed_files(batch), batch_id),
        )

    def panel(self) -> DataFrame:
        """Return the consolidated rows from all files processed so far."""
        return get_valid_rows(self.journal.read().where("NOT is_new"))

    def result(self) -> DataFrame:
        return self.totals.read()
