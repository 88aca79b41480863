"""Test the enrichment jobs with a responder that runs on the executors. All model responses are synthetic."""

import json
import time
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from ownerline.operators.remote import RateLimit, RetryableError
from ownerline.plans.enrichment import research_companies, structure_research
from ownerline.plans.incremental import (
    enrich_pending,
    refresh_companies,
    compute_run_cost,
    run_incremental,
)
from ownerline.plans.registry import MasterRegistry, Registry
from ownerline.plans.responders import ServiceResponder
from ownerline.plans.workspace import Workspace
from ownerline.schemas import MASTER_SCHEMA
from ownerline.sources.ledger import read_published
from tests.support import (
    make_answer_response,
    make_answer_row,
    frame,
    response,
    collect_tuples,
)

FAST_RATE_LIMIT = RateLimit(calls_per_minute=1e6, tasks=2, threads=2, backoff_s=0)


class FakeModelService:
    """Fake model service that records each request in a file, since calls run in separate processes."""

    def __init__(self, folder: Path, owner: str, years: range, failing: str):
        folder.mkdir()
        self.folder = folder
        responses_by_stage = {
            "websearch": response(
                f"Owned by {owner}.", input_tokens=1000, output_tokens=100
            ),
            "json": make_answer_response(
                *(make_answer_row(year=year, GUO=owner) for year in years)
            ),
        }

        def handle_request(request: dict) -> dict:
            (folder / uuid.uuid4().hex).write_text(json.dumps(request))
            if request["bvd_id"] == failing:
                raise ValueError("refused")
            return responses_by_stage[request["stage"]]

        self.responder = ServiceResponder(
            handle_request, FAST_RATE_LIMIT, calls_per_commit=2
        )

    def stopping(self, requests, commit_batch) -> None:
        """Run the responder and raise ``KeyboardInterrupt`` as soon as its first batch is committed."""

        def commit_and_interrupt(responses) -> None:
            commit_batch(responses)
            raise KeyboardInterrupt

        replace(self.responder, pace=replace(FAST_RATE_LIMIT, tasks=1))(
            requests, commit_and_interrupt
        )

    def requests(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]

    def calls(self) -> list[str]:
        return sorted(
            f"{request['bvd_id']} {request['tool']}" for request in self.requests()
        )


@pytest.fixture
def registry(spark) -> Registry:
    firms = [
        {"bvd_id_number": bvd_id, "year": 1995, "companyname": f"Firm {bvd_id}"}
        for bvd_id in "ABCD"
    ]
    links = [
        {
            "bvd_id_number": "A",
            "year_of_control": 1995,
            "orbis_controlling_name": "Known Parent",
        }
    ]
    return Registry(
        frame(spark, "firm_years", firms),
        frame(spark, "control_links", links),
        frame(spark, "ownership_names", []),
    )


def test_interrupted_run_resumes_and_refresh_overwrites_only_on_success(
    spark, registry, tmp_path
):
    def open_workspace():
        return Workspace(spark, f"{tmp_path}/workspace")

    service = FakeModelService(
        tmp_path / "first", "Old Owner", range(1995, 1998), failing="D"
    )
    with pytest.raises(KeyboardInterrupt):
        run_incremental(open_workspace(), registry, service.stopping)
    assert 0 < len(service.calls()) < 4

    run = run_incremental(open_workspace(), registry, service.responder)
    expected_calls = [
        f"{bvd_id} {tool}"
        for bvd_id in "ABC"
        for tool in ("code_interpreter", "web_search")
    ]
    assert [
        call for call in service.calls() if call != "D web_search"
    ] == expected_calls
    assert (run.done_before, run.companies) == (0, 4)
    assert collect_tuples(
        open_workspace().outcomes.read(), "bvd_id", "status", "reason", "panel_rows"
    ) == [
        *[(bvd_id, "formatted", None, 3) for bvd_id in "ABC"],
        ("D", "research_failed", "refused", 0),
    ]
    prompts = {
        request["stage"]: request["prompt"]
        for request in service.requests()
        if request["bvd_id"] == "A"
    }
    assert "Firm A" in prompts["websearch"]
    assert (
        "Owned by Old Owner." in prompts["json"] and "Known Parent" in prompts["json"]
    )

    service = FakeModelService(
        tmp_path / "second", "New Owner", range(1995, 1996), failing="B"
    )
    requests_df = frame(
        spark,
        "refresh_requests",
        [{"bvd_id": bvd_id, "stage": "json"} for bvd_id in "AABZ"],
    )
    refresh_companies(open_workspace(), registry, requests_df, service.responder)
    assert service.calls() == ["A code_interpreter", "B code_interpreter"]
    assert collect_tuples(
        open_workspace().panels.read().groupBy("bvd_id", "guo").count()
    ) == [
        ("A", "New Owner", 1),
        ("B", "Old Owner", 3),
        ("C", "Old Owner", 3),
    ]
    rejected_df = read_published(spark, f"{tmp_path}/workspace/rejected_requests")
    assert collect_tuples(rejected_df, "bvd_id", "reason") == [("Z", "unknown_company")]


def test_single_stages_process_selected_companies_and_reuse_responses(
    spark, registry, tmp_path
):
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    service = FakeModelService(tmp_path / "calls", "Owner", range(1), "")
    first_run_df = research_companies(
        workspace, registry, service.responder, "gpt-5-mini", company_ids=["B"]
    )
    assert collect_tuples(
        first_run_df, "bvd_id", "outcome", "research_text", "cost_usd"
    ) == [("B", "stored", "Owned by Owner.", 0.00045)]
    rerun_df = research_companies(
        workspace, registry, service.responder, "gpt-5-mini", company_ids=["B"]
    )
    assert collect_tuples(rerun_df, "outcome") == [("reused",)]
    for outcome in ("stored", "reused"):
        structured_df = structure_research(
            workspace, registry, service.responder, "gpt-5-mini"
        )
        assert collect_tuples(structured_df, "bvd_id", "outcome") == [("B", outcome)]
    assert service.calls() == ["B code_interpreter", "B web_search"]
    assert (
        workspace.responses.read()
        .dropna(subset=["saved_at", "elapsed_s", "prompt_hash", "content"])
        .count()
        == 2
    )


def test_restarted_refresh_skips_committed_calls(spark, registry, tmp_path):
    def refresh(responder, *request_ids: int):
        rows = [
            {"request_id": i, "bvd_id": "ABCD"[i % 4], "stage": "websearch"}
            for i in request_ids
        ]
        workspace = Workspace(spark, f"{tmp_path}/workspace")
        refresh_companies(
            workspace, registry, frame(spark, "refresh_requests", rows), responder
        )
        return workspace

    service = FakeModelService(tmp_path / "calls", "Owner", range(1), "")
    with pytest.raises(KeyboardInterrupt):
        refresh(service.stopping, 0, 1, 2, 3)
    assert 0 < len(service.calls()) < 4
    refresh(service.responder, 0, 1, 2, 3)
    assert len(service.calls()) == len(set(service.calls())) == 8
    workspace = refresh(service.responder, 0, 1, 2, 3, 4)
    assert len(service.calls()) == 9 and service.calls().count("A web_search") == 2
    for run_no, calls, research_calls in ((workspace.run_no, 1, 1), (None, 9, 5)):
        total = compute_run_cost(workspace, run_no).where("level = 0").first()
        assert (total.calls, total.cost_usd, total.wasted_usd) == (
            calls,
            pytest.approx(research_calls * 0.00225),
            0,
        )
        assert total.elapsed_s > 0


def test_slow_call_does_not_block_other_batches(spark, registry, tmp_path):
    def handle_request(request: dict) -> dict:
        # Block the call for A until the other three batches are committed.
        deadline = time.monotonic() + 60
        while (
            request["bvd_id"] == "A"
            and len(list(tmp_path.glob("responses/*/_SUCCESS"))) < 3
        ):
            if time.monotonic() > deadline:
                raise TimeoutError
            time.sleep(0.05)
        return {"output": [{"content": [{"text": "A reply."}]}]}

    responder = ServiceResponder(handle_request, FAST_RATE_LIMIT, calls_per_commit=1)
    progress_df = enrich_pending(Workspace(spark, str(tmp_path)), registry, responder)
    assert collect_tuples(progress_df, "status", "calls") == [("answered", 2)] * 4


def test_manual_master_csv_can_replace_raw_tables(spark, registry, tmp_path):
    header = ["note", *(name.upper() for name in reversed(MASTER_SCHEMA))]
    rows = [
        {
            "BVD_ID": "IN*1",
            "YEAR": "1999.0",
            "COMPANY_NAME": '"First, Ltd."',
            "PARENT_COMPANY_NAME_ORBIS": "Corrected",
        },
        {"BVD_ID": "IN*1", "YEAR": "1995", "COMPANY_NAME": "Earlier"},
        {"BVD_ID": "NA", "YEAR": "1995"},
    ]
    lines = [header, *([row.get(name, "") for name in header] for row in rows)]
    (tmp_path / "master*.csv").write_bytes(
        "".join(",".join(line) + "\r\n" for line in lines).encode()
    )
    master_registry = MasterRegistry.from_csv(
        spark, f"{tmp_path}/master*.csv", registry.ownership_names
    )
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    service = FakeModelService(tmp_path / "calls", "Owner", range(1), "")
    run_incremental(workspace, master_registry, service.responder)
    assert collect_tuples(workspace.panels.read(), "bvd_id", "company_name_orbis") == [
        ("IN*1", "First, Ltd.")
    ]
    prompts = {request["stage"]: request["prompt"] for request in service.requests()}
    assert "First, Ltd." in prompts["websearch"]
    assert (
        '"year":{"0":1995,"1":1999}' in prompts["json"]
        and "Corrected" in prompts["json"]
    )


@pytest.mark.parametrize(
    "job", [research_companies, structure_research, run_incremental]
)
def test_rejects_unpriced_model_before_calling_service(spark, registry, tmp_path, job):
    with pytest.raises(ValueError, match="no price"):
        job(
            Workspace(spark, str(tmp_path)),
            registry,
            responder=pytest.fail,
            model="trial",
        )


def test_retries_transient_failures_on_executors(spark, registry, tmp_path):
    def handle_request(request: dict) -> str:
        marker = tmp_path / request["bvd_id"]
        if not marker.exists():
            marker.touch()
            raise RetryableError("rate_limit")
        return "{}" if request["bvd_id"] == "A" else "<html>not JSON</html>"

    workspace = Workspace(spark, f"{tmp_path}/workspace")
    outcomes_df = research_companies(
        workspace,
        registry,
        ServiceResponder(handle_request, FAST_RATE_LIMIT),
        company_ids=["A", "B"],
    )
    assert collect_tuples(outcomes_df, "bvd_id", "outcome") == [
        ("A", "stored"),
        ("B", "failed"),
    ]
