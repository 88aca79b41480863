"""Key extraction, validation and parsing for per-company CSV panels loaded as one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
)

from ownerline.functions.csv_text import (
    csv_cells,
    split_csv_records,
    has_unclosed_quote,
)
from ownerline.operators.frames import (
    with_columns_evaluated_once,
    cast_string_columns,
    tokens_to_null,
)
from ownerline.schemas import BAD_FILES_SCHEMA, FILE_ROWS_SCHEMA, PANEL_SCHEMA
from ownerline.settings import CSV_NULL_TOKENS

_FILE_NAME_PATTERN = r"(?s)\A(.+)_([^_]+)_panel\.csv\z"
_EMPTY_PLACEHOLDER = "%empty"
_EXPECTED_HEADER = f"array({', '.join(map(repr, PANEL_SCHEMA))})"


def panel_file_name() -> Column:
    """Build the file name ``{bvd_id}_{model}_panel.csv``, escaping values only as needed to round-trip the key.

    An underscore in the model is encoded as ``%5F``, and an empty ID or model as ``%empty``.
    """
    model = regexp_replace(regexp_replace("model", "%(?=(?:25)*5F)", "%25"), "_", "%5F")
    bvd_id, model = (
        regexp_replace(part, rf"\A(?=(?:{_EMPTY_PLACEHOLDER})*\z)", _EMPTY_PLACEHOLDER)
        for part in ("bvd_id", model)
    )
    return concat(bvd_id, lit("_"), model, lit("_panel.csv"))


def with_panel_key(files: DataFrame, keep_misnamed: bool = False) -> DataFrame:
    """Add the key columns encoded by ``panel_file_name``. Misnamed files are dropped, or get a null key if kept."""
    parts = (
        nullif(regexp_extract("file_name", _FILE_NAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    bvd_id, model = (
        regexp_replace(
            part, rf"\A{_EMPTY_PLACEHOLDER}(?=(?:{_EMPTY_PLACEHOLDER})*\z)", ""
        )
        for part in parts
    )
    model = regexp_replace(regexp_replace(model, "%5F", "_"), "%25(?=(?:25)*5F)", "%")
    files = (
        files
        if keep_misnamed
        else files.where(col("file_name").rlike(_FILE_NAME_PATTERN))
    )
    return files.select("*", bvd_id.alias("bvd_id"), model.alias("model"))


def split_files(files: DataFrame) -> DataFrame:
    """Split each ``.csv`` file into a lowercase ``header`` and a ``body`` of cells, and add a validation ``status``."""
    csv_files = with_columns_evaluated_once(
        files.where("file_name LIKE '%.csv'"), lines=split_csv_records(col("content"))
    )
    is_unclosed = has_unclosed_quote(F.expr("try_element_at(lines, -1)"))
    csv_files = with_columns_evaluated_once(
        csv_files, grid=transform("lines", csv_cells), is_unclosed=is_unclosed
    ).selectExpr(
        "*",
        "transform(get(grid, 0), name -> lower(name)) AS header",
        "slice(grid, 2, size(grid)) AS body",
    )
    status_expr = (
        "CASE WHEN header IS NULL THEN 'empty' WHEN is_unclosed THEN 'unclosed_quote' "
        "WHEN exists(body, cells -> size(cells) > size(header)) THEN 'long_record' ELSE 'ok' END AS status"
    )
    return csv_files.selectExpr("* EXCEPT (lines, grid, is_unclosed)", status_expr)


def parse_files(
    files: DataFrame, null_tokens: tuple[str, ...] = CSV_NULL_TOKENS
) -> DataFrame:
    """Parse all ``.csv`` files into typed panel rows, resolving columns from each file's own header.

    ``model`` and ``named_id`` come from the file name. A file with no rows yields one row with a null ``row_pos``,
    which retains ``content`` if the file is malformed, so a single pass produces both panel and quarantine data.
    """
    tokenized_files = split_files(with_panel_key(files, keep_misnamed=True))
    column_indices = F.expr(
        f"transform({_EXPECTED_HEADER}, name -> int(array_position(header, name)) - 1)"
    )
    records = (
        tokenized_files.withColumn("places", column_indices)
        .selectExpr(
            "file_name",
            "model",
            "bvd_id AS named_id",
            "status",
            "if(status = 'ok', NULL, content) AS content",
            "places",
            "if(status = 'ok', body, NULL) AS body",
        )
        .selectExpr("* EXCEPT (body)", "posexplode_outer(body) AS (row_pos, cells)")
    )
    panel_columns = {
        name: F.expr(f"get(cells, get(places, {index}))")
        for index, name in enumerate(PANEL_SCHEMA)
    }
    raw_rows = records.withColumns(panel_columns).drop("places", "cells")
    return cast_string_columns(
        tokens_to_null(raw_rows, null_tokens, list(PANEL_SCHEMA)), PANEL_SCHEMA
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed panel rows with their file name and row position."""
    return parsed.where("row_pos IS NOT NULL").selectExpr(*FILE_ROWS_SCHEMA)


def malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their status and content."""
    return parsed.where("status <> 'ok'").selectExpr(*BAD_FILES_SCHEMA)


def get_company_rows(parsed: DataFrame) -> DataFrame:
    """Return rows from correctly named files, keyed by the company and model in the file name."""
    rows = parsed.where("row_pos IS NOT NULL AND named_id IS NOT NULL")
    return rows.withColumn("bvd_id", col("named_id")).selectExpr(
        "model", "row_pos", *PANEL_SCHEMA
    )


def to_file_rows(panel: DataFrame) -> DataFrame:
    """Convert formatted panels to the rows their CSV files would parse to. Each window partition is one answer."""
    numbered = panel.withColumn("file_name", panel_file_name()).selectExpr(
        "file_name",
        "row_number() OVER (PARTITION BY bvd_id, model ORDER BY row_pos, slot) - 1 AS row_pos",
        *PANEL_SCHEMA,
    )
    return tokens_to_null(numbered, CSV_NULL_TOKENS, list(PANEL_SCHEMA))


def audit_files(tokenized_files: DataFrame) -> DataFrame:
    """Report each file's status and, for valid files, total and short record counts and header schema drift."""
    audit_exprs = {
        "records": "bigint(size(body))",
        "short_records": "bigint(size(filter(body, cells -> size(cells) < size(header))))",
        "missing_columns": f"sort_array(array_except({_EXPECTED_HEADER}, header))",
        "extra_columns": f"sort_array(array_except(header, {_EXPECTED_HEADER}))",
        "reordered": f"array_intersect(header, {_EXPECTED_HEADER}) <> array_intersect({_EXPECTED_HEADER}, header)",
    }
    return tokenized_files.selectExpr(
        "file_name",
        "status",
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in audit_exprs.items()
        ],
    )
