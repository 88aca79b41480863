"""Character-by-character reference parser for company CSV files."""

from ownerline.schemas import PANEL_SCHEMA
from ownerline.settings import CSV_NULL_TOKENS
from tests.brute_force.responses import file_key, whole_number


def split(content: str) -> tuple[str, list[list[str]]]:
    """Parse CSV content and return its parse status and records."""
    text = content.removeprefix("\ufeff")
    records, cells, cell, in_quotes, pos = [], [], None, False, 0
    while pos < len(text):
        token_length = 2 if text.startswith('""' if in_quotes else "\r\n", pos) else 1
        token = text[pos : pos + token_length]
        pos += token_length
        if in_quotes:
            in_quotes = token != '"'
            cell += token[0] if in_quotes else ""
        elif token == '"' and cell is None:
            cell, in_quotes = "", True
        elif token == ",":
            cells, cell = [*cells, cell or ""], None
        elif token.endswith("\n"):
            records += [[*cells, cell or ""]] if cells or cell is not None else []
            cells, cell = [], None
        else:
            cell = (cell or "") + token
    records += [[*cells, cell or ""]] if cells or cell is not None else []
    if not records or in_quotes:
        return "unclosed_quote" if in_quotes else "empty", records
    return (
        "long_record"
        if any(len(record) > len(records[0]) for record in records)
        else "ok"
    ), records


def parse_csv_files(tables) -> list[tuple[str, str, list[list[str]]]]:
    return [
        (file["file_name"], *split(file["content"]))
        for file in tables["panel_files"]
        if file["file_name"].endswith(".csv")
    ]


def consolidate_files(tables) -> list[dict]:
    rows = []
    for file_name, status, records in parse_csv_files(tables):
        for row_pos, record in enumerate(records[1:] if status == "ok" else []):
            header = [column.lower() for column in records[0]]
            cells = {
                column: cell
                for column, cell in reversed(
                    list(zip(header, record + [None] * len(header)))
                )
            }
            values = {
                column: (
                    None if cells.get(column) in CSV_NULL_TOKENS else cells.get(column)
                )
                for column in PANEL_SCHEMA
            }
            int_values = {
                column: whole_number(values[column])
                for column, dtype in PANEL_SCHEMA.items()
                if dtype == "int"
            }
            rows.append(
                {"file_name": file_name, "row_pos": row_pos} | values | int_values
            )
    return rows


def group_by_company(tables) -> dict[tuple, list[dict]]:
    """Group rows by the company and model in their file name, skipping files with invalid names."""
    panels = {}
    for row in consolidate_files(tables):
        if key := file_key(row["file_name"], ("panel.csv",)):
            panels.setdefault(key[:2], []).append(row)
    return panels
