"""Simulate enrichment runs by replaying the model call log."""

from tests.brute_force.responses import (
    PanelFormatter,
    envelopes,
    file_key,
    first_text,
    empty_if_rejected,
)


class RunSimulator:
    def __init__(self, tables):
        self.format = PanelFormatter(tables)
        self.companies = sorted(self.format.names)
        self.stored = envelopes(tables)
        self.old_panels = {
            key[:2]
            for file in tables["panel_files"]
            if (key := file_key(file["file_name"], ("panel.csv",)))
        }
        self.new_panels, self.called = {}, []
        sorted_calls = sorted(tables["model_calls"], key=lambda call: call["call_id"])
        self.replies = {
            (call["bvd_id"], call["model"], call["stage"]): call
            for call in sorted_calls
        }

    def pending(self) -> list[str]:
        completed = self.old_panels | self.new_panels.keys()
        return [
            bvd_id for bvd_id in self.companies if (bvd_id, "gpt-5") not in completed
        ]

    def advance(
        self, bvd_id: str, model: str = "gpt-5", redo: set[str] = frozenset()
    ) -> dict:
        outcome = {"bvd_id": bvd_id, "calls": 0, "panel_rows": 0}
        for stage, failure_status in (
            ("websearch", "research_failed"),
            ("json", "structure_failed"),
        ):
            key = (bvd_id, model, stage)
            if key in self.stored and stage not in redo:
                continue
            if (
                stage == "json"
                and first_text(self.stored[bvd_id, model, "websearch"]) is None
            ):
                return outcome | {"status": failure_status}
            outcome["calls"] += 1
            self.called.append(key)
            if key not in self.replies or self.replies[key]["error"] is not None:
                return outcome | {"status": failure_status}
            self.stored[key] = self.replies[key]
        rows = empty_if_rejected(
            self.format, bvd_id, model, self.stored[bvd_id, model, "json"]
        )
        if rows:
            self.new_panels[bvd_id, model] = rows
        return outcome | {
            "status": "formatted" if rows else "format_failed",
            "panel_rows": len(rows),
        }
