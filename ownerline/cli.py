"""Command-line interface: ``python -m ownerline <job> ...``."""

import argparse
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators.citations import get_latest_pages
from ownerline.operators.frames import empty_dataframe
from ownerline.operators.release import to_release_rows, files_to_release_rows
from ownerline.operators.remote import RateLimit
from ownerline.plans import (
    checking,
    deletions,
    enrichment,
    formatting,
    incremental,
    master,
    release,
    research,
    responses,
)
from ownerline.plans.registry import AnyRegistry, MasterRegistry, Registry
from ownerline.plans.responders import ReplayResponder, Responder, ServiceResponder
from ownerline.plans.workspace import Workspace
from ownerline.queries.catalog import QUERIES
from ownerline.schemas import INPUT_TABLE_SCHEMAS
from ownerline.session import session_builder
from ownerline.settings import DEFAULT_MODEL, RESEARCH_STAGE, DEFAULT_STUDY, StudyConfig
from ownerline.sources.company_files import write_company_files
from ownerline.sources.tables import read_input, read_table, stream_table, write_table
from ownerline.sources.web import ModelClient
from ownerline.streaming.calls import (
    HourlySpendJob,
    RefreshStatusJob,
    StoreResponsesJob,
)
from ownerline.streaming.dictionary import NameDictionaryJob
from ownerline.streaming.panels import ConsolidatePanelsJob, FormatPanelsJob
from ownerline.streaming.sessions import CompanySessionsJob

# Job name -> (job class, streaming input tables, static input tables).
_STREAMING_JOBS = {
    "responses": (StoreResponsesJob, ["model_calls"], []),
    "panels": (FormatPanelsJob, ["model_calls"], ["firm_years", "ownership_names"]),
    "files": (ConsolidatePanelsJob, ["panel_files"], []),
    "spend": (HourlySpendJob, ["model_calls"], []),
    "sessions": (CompanySessionsJob, ["model_calls"], []),
    "refreshes": (RefreshStatusJob, ["refresh_requests", "model_calls"], []),
    "dictionary": (NameDictionaryJob, ["ownership_names"], []),
}

_OPTIONS = {
    "firm_years": {"help": "the firm registry, as Parquet or .dta"},
    "control_links": {
        "help": "who controlled each company in each year, as Parquet or .dta"
    },
    "master": {
        "help": "a master CSV, one file or a folder of parts, in place of the two raw tables"
    },
    "no_null_matches": {
        "action": "store_true",
        "help": "give no controllers to rows that lack an ID or a year",
    },
    "plain": {
        "action": "store_true",
        "help": "publish uncompressed CSV and fixed-width .dta text; far larger",
    },
    "ownership_names": {"help": "name and ID pairs, as Parquet or .dta"},
    "response_files": {"help": "a folder of one JSON file per response"},
    "panel_files": {"help": "a folder of one CSV file per company and model"},
    "response_files_inventory": {
        "help": "Parquet with the file_name of each response file, to spare listing them"
    },
    "panel_files_inventory": {
        "help": "Parquet with the file_name of each panel file, to spare listing them"
    },
    "panel_release": {"help": "the published panel, as Parquet"},
    "refresh_requests": {"help": "the stages to redo, as Parquet"},
    "model_calls": {
        "help": "the service's call log as Parquet; jobs that call the model replay it"
    },
    "source_pages": {
        "help": "stored fetches of the cited pages as Parquet, to use instead of the web"
    },
    "research_reports": {"help": "further research texts, as Parquet"},
    "run": {"type": int, "help": "only the calls of the run with this number"},
    "workspace": {"help": "the folder that keeps responses and panels between runs"},
    "output": {"help": "the folder to publish into"},
    "name": {
        "default": release.DEFAULT_NAME,
        "help": "the name of the published panel",
    },
    "model": {"default": DEFAULT_MODEL},
    "company": {"action": "append", "help": "only this company ID; may be repeated"},
    "limit": {"type": int, "help": "take at most this many pending companies"},
    "seed": {"type": int, "default": 0},
    "endpoint": {"help": "the URL of the hosted model"},
    "key_variable": {
        "help": "the environment variable of the executors that holds the endpoint's key"
    },
    "calls_per_minute": {"type": float, "default": RateLimit.calls_per_minute},
    "tokens_per_minute": {
        "type": float,
        "help": "the service's limit on prompt tokens, if it has one",
    },
    "tasks": {
        "type": int,
        "default": RateLimit.tasks,
        "help": "how many tasks make calls",
    },
    "country": {"default": DEFAULT_STUDY.country},
    "first_year": {"type": int, "default": DEFAULT_STUDY.first_year},
    "last_year": {"type": int, "default": DEFAULT_STUDY.last_year},
}
_FIRM_OPTIONS = ("firm_years",)
_RAW_INPUT_OPTIONS = (*_FIRM_OPTIONS, "control_links")
_COMPANY_OPTIONS = (*_RAW_INPUT_OPTIONS, "master", "no_null_matches")
_STORED_FILE_OPTIONS = ("response_files", "panel_files")
_RESEARCH_TEXT_OPTIONS = ("response_files", "research_reports")
_STUDY_OPTIONS = ("country", "first_year", "last_year")
_THROUGHPUT_OPTIONS = ("calls_per_minute", "tasks")
_SERVICE_OPTIONS = (
    "model_calls",
    "endpoint",
    "key_variable",
    "tokens_per_minute",
    *_THROUGHPUT_OPTIONS,
)
_PUBLISH_OPTIONS = ("name", "plain")
_MODEL_CALL_OPTIONS = (
    "model",
    *_SERVICE_OPTIONS,
    *_STORED_FILE_OPTIONS,
    *_STUDY_OPTIONS,
)


class _Arguments:
    """Build job inputs from parsed command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self._options = spark, options

    def __getattr__(self, name: str):
        return getattr(self._options, name, None)

    def table(self, name: str) -> DataFrame:
        path = getattr(self, name)
        inventory_path = getattr(self, f"{name}_inventory")
        if not path:
            return empty_dataframe(self.spark, INPUT_TABLE_SCHEMAS[name])
        return read_input(
            self.spark,
            path,
            name,
            self.spark.read.parquet(inventory_path) if inventory_path else None,
        )

    @cached_property
    def state(self) -> Workspace:
        return Workspace(
            self.spark, self.workspace, *map(self.table, _STORED_FILE_OPTIONS)
        )

    def registry(
        self, required_tables: tuple[str, ...] = _RAW_INPUT_OPTIONS
    ) -> AnyRegistry:
        if self.master and not any(getattr(self, name) for name in _RAW_INPUT_OPTIONS):
            return MasterRegistry.from_csv(
                self.spark, self.master, self.table("ownership_names")
            )
        if not self.master and all(getattr(self, name) for name in required_tables):
            return Registry(
                *map(self.table, (*_RAW_INPUT_OPTIONS, "ownership_names")),
                match_nulls=not self.no_null_matches,
            )
        raise SystemExit(
            f"give either {' with '.join(map(_format_flag, required_tables))}, or --master"
        )

    def study(self) -> StudyConfig:
        return StudyConfig(self.country, self.first_year, self.last_year)

    def pace(self) -> RateLimit:
        token_limit = (
            RateLimit.tokens_per_minute
            if self.tokens_per_minute is None
            else self.tokens_per_minute
        )
        return RateLimit(
            self.calls_per_minute, self.tasks, tokens_per_minute=token_limit
        )

    def responder(self) -> Responder:
        if self.model_calls and not self.endpoint:
            return ReplayResponder(self.table("model_calls"))
        if self.endpoint and self.key_variable and not self.model_calls:
            return ServiceResponder(
                ModelClient(self.endpoint, self.key_variable), self.pace()
            )
        raise SystemExit("give either --endpoint with --key-variable, or --model-calls")

    def for_calls(
        self, required_tables: tuple[str, ...] = _RAW_INPUT_OPTIONS
    ) -> tuple[Workspace, AnyRegistry, Responder]:
        return self.state, self.registry(required_tables), self.responder()


def _format_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _print_cost(given: _Arguments, run_no: int | None) -> None:
    cost_df = (
        incremental.compute_run_cost(given.state, run_no)
        .where("level < 2")
        .orderBy("level", "stage")
    )
    for row in cost_df.collect():
        label = row.stage or ("all runs" if run_no is None else f"run {run_no}")
        print(
            f"{label}: {row.calls} calls ({row.failed_calls} failed) took {row.elapsed_s:.1f} s and cost "
            f"${row.cost_usd:.2f}, of which ${row.wasted_usd:.2f} has bought no panel so far"
        )


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)


def _write_panel_release(panel_df: DataFrame, given: _Arguments) -> None:
    """Write a copy of the published rows to ``panel_release.parquet`` so queries can run on the output directory."""
    write_table(files_to_release_rows(panel_df), given.output, "panel_release")
    print(f"{panel_df.count()} panel rows published")


def _validate(given: _Arguments) -> None:
    """Flag raw rows that would be dropped, duplicated or misassigned in the master table."""
    _show_counts(
        master.validate_inputs(
            *map(given.table, _RAW_INPUT_OPTIONS), given.output, given.study()
        ),
        "table_name",
        "rule",
    )


def _build_master(given: _Arguments) -> None:
    """Join the registry with the control links and publish the master table."""
    master_df = master.publish_master(
        *map(given.table, _RAW_INPUT_OPTIONS),
        given.output,
        match_nulls=not given.no_null_matches,
    )
    print(f"{master_df.count()} master rows")


def _import(given: _Arguments) -> None:
    """Load response files, and optionally a call log, into the workspace."""
    workspace = Workspace(given.spark, given.workspace)
    _show_counts(
        responses.import_responses(workspace, given.table("response_files")), "status"
    )
    if given.model_calls:
        _show_counts(
            responses.merge_calls(workspace, given.table("model_calls")), "action"
        )


def _research(given: _Arguments) -> None:
    """Request ownership histories from the model."""
    inputs = given.for_calls(_FIRM_OPTIONS)
    _show_counts(
        enrichment.research_companies(
            *inputs, given.model, given.company, given.study()
        ),
        "outcome",
    )
    _print_cost(given, given.state.run_no)


def _structure(given: _Arguments) -> None:
    """Call the model to convert stored research into year-by-year tables."""
    _show_counts(
        enrichment.structure_research(
            *given.for_calls(), given.model, given.company, given.study()
        ),
        "outcome",
    )
    _print_cost(given, given.state.run_no)


def _print_format_summary(result: formatting.FormattingResult) -> None:
    print(
        f"{result.panels.count()} panel rows written, {result.rejects.count()} answers rejected"
    )


def _format(given: _Arguments) -> None:
    """Build panels from stored responses."""
    registry = given.registry(_FIRM_OPTIONS)
    _print_format_summary(
        formatting.format_panels(
            given.state, registry, given.model, given.company, given.study()
        )
    )


def _rebuild_changed_panels(given: _Arguments) -> None:
    """Ingest replaced response files and rebuild panels whose response changed, without calling the model."""
    workspace = Workspace(given.spark, given.workspace)
    files_df = given.table("response_files")
    _print_format_summary(
        formatting.reprocess_replaced(
            workspace, given.registry(_FIRM_OPTIONS), files_df, given.study()
        )
    )


def _rerun_deleted_stages(given: _Arguments) -> None:
    """Rerun stages whose response files were deleted and replace the affected companies' panels."""
    directories = (given.workspace, given.response_files)
    status_df = deletions.reprocess_deleted(
        given.spark, *directories, given.registry(), given.responder(), given.study()
    )
    _show_counts(status_df, "status", "reason")


def _run(given: _Arguments) -> None:
    """Run the research, structuring and formatting stages for companies that have no panel."""
    run = incremental.run_incremental(
        *given.for_calls(), given.model, given.limit, given.study()
    )
    _show_counts(run.statuses(), "status", "reason")
    _print_cost(given, given.state.run_no)


def _refresh(given: _Arguments) -> None:
    """Rerun the requested stages and replace the affected panels."""
    workspace, registry, responder = given.for_calls()
    requests_df = given.table("refresh_requests")
    _show_counts(
        incremental.refresh_companies(
            workspace, registry, requests_df, responder, given.study()
        ),
        "status",
    )
    _print_cost(given, workspace.run_no)


def _report_cost(given: _Arguments) -> None:
    """Report the USD cost and duration of the workspace's recorded calls, without calling the model."""
    _print_cost(given, given.run)


def _export(given: _Arguments) -> None:
    """Write the workspace's panels as one CSV per company and model."""
    file_count = write_company_files(
        given.state.panels.read(), given.output, order=["row_pos", "slot"]
    )
    print(f"{file_count} company files written")


def _consolidate(given: _Arguments) -> None:
    """Merge a directory of company files and publish the result as CSV and .dta."""
    merged = release.consolidate_panels(
        given.table("panel_files"), given.output, given.name
    )
    _write_panel_release(merged.rows, given)
    print(f"{merged.files_merged} files merged")


def _publish(given: _Arguments) -> None:
    """Publish the workspace's panels, with any older company files, as CSV and .dta."""
    _write_panel_release(
        release.publish_release(given.state, given.output, given.name, given.plain),
        given,
    )


def _release(given: _Arguments) -> None:
    """Run the full pipeline from raw tables to the published panel."""
    panel_df = release.build_release(
        *given.for_calls(),
        given.output,
        given.name,
        given.model,
        given.study(),
        given.plain,
    )
    _write_panel_release(panel_df, given)
    _print_cost(given, given.state.run_no)


def _update(given: _Arguments) -> None:
    """Replace companies' rows in the published panel with the rows from their newer files."""
    updated_df = release.update_release(
        given.table("panel_release"), given.table("panel_files"), given.output
    )
    write_table(
        to_release_rows(updated_df, "source_row"), given.output, "panel_release"
    )
    _show_counts(updated_df, "origin")


def _backfill(given: _Arguments) -> None:
    """Backfill missing owner IDs in the published panel from the name dictionary."""
    backfilled_df = release.backfill_release(
        given.table("panel_release"), given.table("ownership_names"), given.output
    )
    write_table(backfilled_df, given.output, "panel_release")
    _show_counts(backfilled_df, "filled", "conflicts")


def _extend(given: _Arguments) -> None:
    """Publish each company's parents per year from the registry, using model output for missing years."""
    inputs = (
        given.registry(),
        given.table("panel_release"),
        given.table("panel_files"),
    )
    _show_counts(
        release.extend_registry(*inputs, given.output, given.model, given.study()),
        "origin",
        "disputed",
    )


def _load_research_texts(given: _Arguments) -> DataFrame:
    return research.get_research_texts(
        given.state.current_responses(RESEARCH_STAGE), given.table("research_reports")
    )


def _extract_facts(given: _Arguments) -> None:
    """Extract owners and ownership periods from stored research, without calling the model."""
    result = research.extract_facts(_load_research_texts(given), given.output)
    print(f"{result.rows.count()} facts written; statements set aside:")
    _show_counts(result.set_aside, "reason")


def _draft(given: _Arguments) -> None:
    """Publish a panel from the stored research alone, without the structuring call."""
    result = research.panel_from_research(
        _load_research_texts(given),
        given.registry(_FIRM_OPTIONS),
        given.output,
        given.study(),
    )
    print(f"{result.rows.count()} panel rows written; companies set aside:")
    _show_counts(result.set_aside, "reason")


def _sample(given: _Arguments) -> None:
    """Sample company panels for manual source review."""
    _show_counts(
        checking.draw_review_sample(
            given.table("panel_release"), given.output, given.seed
        ),
        "model",
        "stratum",
    )


def _verify(given: _Arguments) -> None:
    """Fetch the pages cited by the published panel and verify its claims against them."""
    release_df = given.table("panel_release")
    if given.source_pages:
        pages_df = get_latest_pages(given.table("source_pages"))
    else:
        pages_df = checking.fetch_cited_pages(
            release_df, given.output, pace=given.pace()
        )
    _show_counts(
        checking.verify_source_claims(release_df, pages_df, given.output).verdicts,
        "verdict",
    )


# Job name -> (handler, required options, optional options).
_JOBS = {
    "validate": (_validate, (*_RAW_INPUT_OPTIONS, "output"), _STUDY_OPTIONS),
    "master": (_build_master, (*_RAW_INPUT_OPTIONS, "output"), ("no_null_matches",)),
    "import": (_import, ("workspace", "response_files"), ("model_calls",)),
    "research": (
        _research,
        ("workspace",),
        (*_FIRM_OPTIONS, "master", "company", *_MODEL_CALL_OPTIONS),
    ),
    "structure": (
        _structure,
        ("workspace",),
        (*_COMPANY_OPTIONS, "company", *_MODEL_CALL_OPTIONS),
    ),
    "format": (
        _format,
        ("workspace", "ownership_names"),
        (
            *_FIRM_OPTIONS,
            "master",
            "model",
            "company",
            *_STORED_FILE_OPTIONS,
            *_STUDY_OPTIONS,
        ),
    ),
    "redo": (
        _rebuild_changed_panels,
        ("workspace", "ownership_names", "response_files"),
        (*_FIRM_OPTIONS, "master", *_STUDY_OPTIONS),
    ),
    "recall": (
        _rerun_deleted_stages,
        ("workspace", "ownership_names", "response_files"),
        (*_COMPANY_OPTIONS, *_SERVICE_OPTIONS, *_STUDY_OPTIONS),
    ),
    "run": (
        _run,
        ("workspace", "ownership_names"),
        (*_COMPANY_OPTIONS, "limit", *_MODEL_CALL_OPTIONS),
    ),
    "refresh": (
        _refresh,
        ("workspace", "ownership_names", "refresh_requests"),
        (*_COMPANY_OPTIONS, *_MODEL_CALL_OPTIONS),
    ),
    "cost": (_report_cost, ("workspace",), ("run",)),
    "export": (_export, ("workspace", "output"), ()),
    "consolidate": (_consolidate, ("panel_files", "output"), ("name",)),
    "publish": (_publish, ("workspace", "output"), (*_PUBLISH_OPTIONS, "panel_files")),
    "release": (
        _release,
        ("workspace", *_RAW_INPUT_OPTIONS, "ownership_names", "output"),
        (*_PUBLISH_OPTIONS, "no_null_matches", *_MODEL_CALL_OPTIONS),
    ),
    "update": (_update, ("panel_release", "panel_files", "output"), ()),
    "backfill": (_backfill, ("panel_release", "ownership_names", "output"), ()),
    "extend": (
        _extend,
        (*_RAW_INPUT_OPTIONS, "ownership_names", "panel_release", "output"),
        ("panel_files", "model", *_STUDY_OPTIONS),
    ),
    "facts": (_extract_facts, ("workspace", "output"), _RESEARCH_TEXT_OPTIONS),
    "draft": (
        _draft,
        ("workspace", "ownership_names", "output"),
        (*_FIRM_OPTIONS, "master", *_RESEARCH_TEXT_OPTIONS, *_STUDY_OPTIONS),
    ),
    "sample": (_sample, ("panel_release", "output"), ("seed",)),
    "verify": (
        _verify,
        ("panel_release", "output"),
        ("source_pages", *_THROUGHPUT_OPTIONS),
    ),
}


def _run_query(given: _Arguments) -> None:
    """Run a query on a directory of input tables."""
    result_df = QUERIES[given.query](given.spark, given.tables)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show()


def _run_stream(given: _Arguments) -> None:
    """Run or resume a streaming job on a directory of input tables."""
    job_class, streaming_tables, static_tables = _STREAMING_JOBS[given.stream]
    job = job_class(
        given.spark,
        given.output,
        *(read_table(given.spark, given.tables, name) for name in static_tables),
    )
    streams = [
        stream_table(given.spark, given.tables, name) for name in streaming_tables
    ]
    if given.every:
        job.start(*streams, processingTime=given.every).awaitTermination()
    else:
        job.catch_up(*streams).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ownerline",
        description="Company-by-year ownership panels on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, required, optional) in _JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        # Detecting deleted files requires a live directory listing, so that job gets no inventory option.
        dir_options = (
            []
            if job is _rerun_deleted_stages
            else [
                option
                for option in (*required, *optional)
                if option in _STORED_FILE_OPTIONS
            ]
        )
        for option in (
            *required,
            *optional,
            *(f"{dir_option}_inventory" for dir_option in dir_options),
        ):
            command.add_argument(
                _format_flag(option), required=option in required, **_OPTIONS[option]
            )

    command = subparsers.add_parser(
        "follow", help=_run_stream.__doc__, description=_run_stream.__doc__
    )
    command.set_defaults(job=_run_stream)
    command.add_argument("stream", choices=_STREAMING_JOBS)
    command.add_argument("tables", help="the folder that holds <table>.parquet")
    command.add_argument(
        "--output", required=True, help="the folder for the job's checkpoint and tables"
    )
    command.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute" instead of catching up once',
    )

    query_help = "\n".join(
        f"  {name}: {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    command = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(job=_run_query)
    command.add_argument("query", choices=QUERIES, metavar="query")
    command.add_argument("tables", help="the folder that holds <table>.parquet")
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ownerline").setLevel(logging.INFO)
    options.job(
        _Arguments(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), options
        )
    )
