"""Brute-force reference for parsing response envelopes and formatting answers as panels."""

import json
import re

from ownerline.queries.master import FIRST_NAMES_SQL
from ownerline.queries.names import NAME_DICTIONARY_SQL
from ownerline.schemas import (
    ANSWER_SCHEMA,
    OWNER_ID_COLUMNS,
    OWNER_ARRAY_COLUMNS,
    PANEL_SCHEMA,
    TOKEN_COUNT_COLUMNS,
)
from ownerline.settings import PLACEHOLDERS, PRICES

INVALID = object()


class RejectedAnswerError(Exception):
    def __init__(self, reason: str, missing: list[str] | None = None):
        self.reason, self.missing = reason, missing


def parse_json(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID


def get_nested(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def file_key(
    name: str, suffixes: tuple[str, ...] = ("websearch.json", "json.json")
) -> tuple | None:
    parts = name.rsplit("_", 2)
    if len(parts) == 3 and all(parts) and parts[2] in suffixes:
        return parts[0], parts[1], parts[2].split(".")[0]
    return None


def envelopes(tables, stage: str | None = None) -> dict[tuple, object]:
    """Return the parsed content of each validly named response file, keyed by ``(bvd_id, model, stage)``."""
    keyed_files = (
        (file_key(file["file_name"]), file["content"])
        for file in tables["response_files"]
    )
    return {
        key: parse_json(content)
        for key, content in keyed_files
        if key and stage in (None, key[2])
    }


def texts(envelope) -> list:
    output = get_nested(envelope, "response", "output")
    return (
        [get_nested(item, "content", 0, "text") for item in output]
        if isinstance(output, list)
        else []
    )


def first_text(envelope) -> str | None:
    return next((text for text in texts(envelope) if text is not None), None)


def usage(envelope) -> dict:
    counts = {
        name: get_nested(envelope, "response", "usage", name)
        for name in TOKEN_COUNT_COLUMNS
    }
    return {
        name: count if type(count) is int else None for name, count in counts.items()
    }


def cost(model: str, envelope) -> float | None:
    if model not in PRICES:
        return None
    return (
        sum(
            (count or 0) * rate
            for count, rate in zip(usage(envelope).values(), PRICES[model])
        )
        / 1e6
    )


def whole_number(cell) -> int | None:
    try:
        number = float(cell)
    except (TypeError, ValueError):
        return None
    return int(number) if number.is_integer() and abs(number) < 2**31 else None


def _cell_to_text(cell) -> str | None:
    if cell is None or isinstance(cell, str):
        return cell
    normalised = json.loads(
        json.dumps(cell), parse_float=lambda text: json.loads(text.removesuffix(".0"))
    )
    return json.dumps(
        normalised, separators=(",", ":"), ensure_ascii=False, sort_keys=True
    )


def _to_records(table) -> list:
    if isinstance(table, list):
        return table if all(isinstance(record, dict) for record in table) else []
    nested = {
        key: table[key] for key in ANSWER_SCHEMA if isinstance(table[key], (list, dict))
    }
    container_types = {type(cells) for cells in nested.values()}
    if (
        container_types == {list}
        and len({len(cells) for cells in nested.values()}) == 1
    ):
        return [table | dict(zip(nested, row)) for row in zip(*nested.values())]
    if container_types == {dict}:
        labels = {label for cells in nested.values() for label in cells}
        if all(re.fullmatch(r"-?[0-9]+", label) for label in labels):
            return [
                table | {key: nested[key].get(label) for key in nested}
                for label in sorted(labels, key=int)
            ]
    return []


def decode(table) -> list[dict]:
    if table is INVALID:
        raise RejectedAnswerError("invalid_json")
    objects = [
        value
        for value in (table if isinstance(table, list) else [table])
        if isinstance(value, dict)
    ]
    if missing := sorted(
        key for key in ANSWER_SCHEMA if not any(key in value for value in objects)
    ):
        raise RejectedAnswerError("missing_keys", missing)
    parsers = {
        "int": whole_number,
        "string": _cell_to_text,
        "array<string>": lambda cell: [
            _cell_to_text(element)
            for element in (cell if isinstance(cell, list) else [cell])
        ],
    }
    rows = [
        {"row_pos": pos}
        | {
            key.lower(): parsers[dtype](record.get(key))
            for key, dtype in ANSWER_SCHEMA.items()
        }
        for pos, record in enumerate(_to_records(table))
    ]
    if not rows:
        raise RejectedAnswerError("bad_shape")
    return rows


def answer_rows(envelope) -> list[dict]:
    if not isinstance(envelope, dict):
        raise RejectedAnswerError("bad_envelope")
    answer = get_nested(texts(envelope), 1)
    if answer is None:
        raise RejectedAnswerError("no_answer")
    return decode(parse_json(answer))


def empty_if_rejected(func, *args) -> list:
    try:
        return func(*args)
    except RejectedAnswerError:
        return []


def salvaged_rows(envelope) -> list[dict]:
    for pos, text in enumerate(
        [] if empty_if_rejected(answer_rows, envelope) else texts(envelope)
    ):
        lines = (text or "").strip(" \t\n\r\f\v").split("\n")
        table = parse_json(
            "\n".join(
                lines[1:-1]
                if lines[0].startswith("```") and lines[-1] == "```"
                else lines
            )
        )
        if isinstance(table, dict) and len(table) == 1:
            (table,) = table.values()
        if rows := empty_if_rejected(decode, table):
            return [row | {"item_pos": pos} for row in rows]
    return []


def owner_rows(envelope) -> list[dict]:
    return [
        row
        | {"slot": slot}
        | {
            name: row[name][slot % len(row[name])] if row[name] else None
            for name in OWNER_ARRAY_COLUMNS
        }
        for row in answer_rows(envelope)
        for slot in range(max(1, *(len(row[name]) for name in OWNER_ARRAY_COLUMNS)))
    ]


def select_preferred_guo(rows: list[dict], row: dict) -> str | None:
    indian_guos = [
        other["guo"]
        for other in rows
        if other["year"] == row["year"] and other["guo_country"] == "India"
    ]
    return row["guo"] if not indian_guos or indian_guos[-1] is None else indian_guos[-1]


def flat_map_answers(tables, func) -> list[dict]:
    """Flat-map ``func`` over the stored structuring-stage envelopes, adding the company ID and model to each row."""
    return [
        {"bvd_id": bvd_id, "model": model} | row
        for (bvd_id, model, _), envelope in envelopes(tables, "json").items()
        for row in empty_if_rejected(func, envelope)
    ]


def urls(text: str | None) -> set[str]:
    return {
        url.rstrip(".")
        for url in re.findall(r"""https?://[^\s,;'"()\[\]]*""", text or "", re.ASCII)
    }


class PanelFormatter:
    def __init__(self, tables):
        self.names = {
            row["bvd_id"]: row["company_name"] for row in tables.sql(FIRST_NAMES_SQL)
        }
        self.ids = {
            row["name"]: row["bvd_id"] for row in tables.sql(NAME_DICTIONARY_SQL)
        }

    def uncleaned(self, bvd_id: str, model: str, envelope) -> list[dict]:
        if bvd_id not in self.names:
            raise RejectedAnswerError("unknown_company")
        rows = owner_rows(envelope)
        identifiers = {
            "bvd_id": bvd_id,
            "model": model,
            "company_name_orbis": self.names[bvd_id],
        }
        enriched = [
            row | identifiers | {"guo_fav_india": select_preferred_guo(rows, row)}
            for row in rows
        ]
        return [
            row
            | {
                column: self.ids.get(row[name])
                for name, column in OWNER_ID_COLUMNS.items()
            }
            for row in enriched
        ]

    def __call__(self, bvd_id: str, model: str, envelope) -> list[dict]:
        rows = self.uncleaned(bvd_id, model, envelope)
        return [
            {name: self._cell(row, name) for name in row}
            | {"bvd_id": bvd_id, "model": model}
            for row in rows
        ]

    @staticmethod
    def _cell(row: dict, column: str):
        years = (row["year"], row["establishment_year"])
        before_establishment = None not in years and years[0] < years[1]
        if (
            before_establishment
            and column in PANEL_SCHEMA
            and column not in ("year", "establishment_year", "sources")
        ):
            return None
        if row[column] == "USA" and column.endswith("country"):
            return "United States"
        return None if row[column] in PLACEHOLDERS else row[column]
