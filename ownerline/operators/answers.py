"""Parse the model's JSON year tables into typed rows and explode them into one row per owner."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.functions.json_text import (
    CELL_READERS,
    as_list,
    as_map,
    as_object,
    let,
    parse_strict_json,
    strip_code_fence,
    unwrap_single_key,
)
from ownerline.operators.frames import best_row, with_columns_evaluated_once
from ownerline.operators.responses import parse_envelopes
from ownerline.schemas import ANSWER_SCHEMA, OWNER_ARRAY_COLUMNS, PANEL_KEY


def _record_cells_sql(record: str) -> str:
    return f"array({', '.join(f'{record}.{key}' for key in ANSWER_SCHEMA)})"


# A missing key is SQL null, whereas a key set to JSON null is a non-null node.
_MISSING_KEYS = "array_compact(array({}))".format(
    ", ".join(
        f"if(object.{key} IS NOT NULL OR exists(records, record -> record.{key} IS NOT NULL), NULL, '{key}')"
        for key in sorted(ANSWER_SCHEMA)
    )
)

# Normalize each layout to rows of cells in ANSWER_SCHEMA order. The two columnar layouts repeat scalars on every row.
_GRID = r"""
    CASE
        WHEN forall(records, record -> record IS NOT NULL)
            THEN transform(records, record -> {record_cells})
        WHEN size(lengths) = 1 AND lengths[0] > 0 AND size(array_compact(labelled)) = 0
            THEN transform(sequence(0, lengths[0] - 1), position ->
                transform(columns, (scalar, key) -> if(lists[key] IS NULL, scalar, lists[key][position])))
        WHEN size(lengths) = 0 AND forall(labels, label -> label.text RLIKE r'\A:[+-]?\d+\z')
            THEN transform(labels, (label, position) ->
                transform(columns, (scalar, key) -> if(labelled[key] IS NULL, scalar, aligned[key][position])))
    END
""".format(record_cells=_record_cells_sql("record"))

_LABEL = (
    "named_struct('number', try_cast(substr(text, 2) AS decimal(38, 0)), 'text', text)"
)
_LABELS = f"""
    sort_array(transform(
        array_distinct(flatten(transform(array_compact(labelled), cells -> map_keys(cells)))), text -> {_LABEL}))
"""

# Align each labelled column to an array with one cell per label. Map lookups would take quadratic time, so a column
# with missing or out-of-order labels is sorted together with one placeholder per label, keeping each label's last cell.
_ALIGNED_CELLS = f"""
    transform(labelled, cells -> if(map_keys(cells) = labels.text, map_values(cells), transform(
        array(sort_array(concat(
            transform(map_keys(cells), (text, turn) -> struct({_LABEL} AS label, turn AS turn)),
            transform(labels, label -> struct(label AS label, -1 AS turn))))),
        sorted -> transform(
            filter(sorted, (entry, i) -> NOT entry.label <=> get(sorted, i + 1).label),
            entry -> get(map_values(cells), entry.turn)))[0]))
"""

_TYPED_ROW = "struct({})".format(
    ", ".join(
        f"{CELL_READERS[cell_type](f'cells[{i}]')} AS {key.lower()}"
        for i, (key, cell_type) in enumerate(ANSWER_SCHEMA.items())
    )
)


def decode_tables(df: DataFrame, node_sql: str) -> DataFrame:
    """Decode a JSON node, given as a SQL expression, adding typed ``rows`` or a failure ``reason``.

    The supported layouts are ``[{"year": 1995}]``, ``{"year": [1995]}`` and ``{"year": {"0": 1995}}``. ``missing``
    lists the absent keys when the reason is ``missing_keys``. Each answer is decoded within its own row, without a
    shuffle, using the same logic regardless of size.
    """
    input_cols = [f"`{name}`" for name in df.columns]
    # Parsing a node as the wrong type returns null, so at most one of ``records`` and ``object`` is set. Each of the
    # object's ``columns`` appears in either ``lists`` or ``labelled``, or in neither if it is a scalar.
    struct_sql = (
        f"struct(node IS NOT NULL AS is_json, {as_object('node', ANSWER_SCHEMA)} AS object, "
        f"transform({as_list('node')}, record -> {as_object('record', ANSWER_SCHEMA)}) AS records)"
    )
    parsed = (
        df.selectExpr(
            *input_cols, f"inline(transform(array({node_sql}), node -> {struct_sql}))"
        )
        .selectExpr("*", f"{_record_cells_sql('object')} AS columns")
        .selectExpr(
            "*",
            f"transform(columns, cells -> {as_list('cells')}) AS lists",
            f"transform(columns, cells -> {as_map('cells')}) AS labelled",
        )
        .selectExpr(
            "*",
            "array_distinct(transform(array_compact(lists), cells -> size(cells))) AS lengths",
            f"{_LABELS} AS labels",
        )
    )
    rows_sql = f"transform({let(_GRID, aligned=_ALIGNED_CELLS)}, cells -> {_TYPED_ROW})"
    decoded = with_columns_evaluated_once(
        parsed, rows=expr(rows_sql), missing=expr(_MISSING_KEYS)
    )
    reason_sql = (
        "CASE WHEN NOT is_json THEN 'invalid_json' WHEN size(missing) > 0 THEN 'missing_keys' "
        "WHEN rows IS NULL OR size(rows) = 0 THEN 'bad_shape' END AS reason"
    )
    return decoded.selectExpr(*input_cols, reason_sql, "missing", "rows").selectExpr(
        *input_cols,
        "reason",
        "if(reason = 'missing_keys', missing, NULL) AS missing",
        "if(reason IS NULL, rows, NULL) AS rows",
    )


def parse_answers(responses: DataFrame) -> DataFrame:
    """Parse the structuring answer from each ``content`` envelope, adding ``reason``, ``missing`` and ``rows``."""
    input_cols = [f"`{name}`" for name in responses.columns]
    raw_answers = parse_envelopes(responses).selectExpr(
        *input_cols, "is_readable", "get(texts, 1) AS answer"
    )
    reason_sql = "CASE WHEN NOT is_readable THEN 'bad_envelope' WHEN answer IS NULL THEN 'no_answer' ELSE reason END"
    decoded = decode_tables(raw_answers, parse_strict_json("answer"))
    return decoded.selectExpr(*input_cols, f"{reason_sql} AS reason", "missing", "rows")


def recover_answers(responses: DataFrame) -> DataFrame:
    """Recover answers rejected only because of their position, a code fence or a wrapper object.

    Every text in a rejected response is tried, and the first valid one is returned with its ``item_pos``. Missing
    content is never filled in or inferred.
    """
    rejected = parse_answers(responses.select(*PANEL_KEY, "content")).where(
        "reason <> 'bad_envelope'"
    )
    texts = parse_envelopes(rejected).selectExpr(
        *PANEL_KEY, "posexplode(texts) AS (item_pos, text)"
    )
    node_sql = let(
        unwrap_single_key("parsed"),
        bare=strip_code_fence("text"),
        parsed=parse_strict_json("bare"),
    )
    valid_answers = decode_tables(texts.where("text IS NOT NULL"), node_sql).where(
        "reason IS NULL"
    )
    return best_row(
        valid_answers.select(*PANEL_KEY, "item_pos", "rows"),
        PANEL_KEY,
        "item_pos",
        lowest=True,
    )


def answer_rows(answers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Explode the ``rows`` of each decoded answer, with each row's position in ``row_pos``."""
    exploded = answers.selectExpr(
        *PANEL_KEY, *carry, "posexplode(rows) AS (row_pos, cells)"
    )
    return exploded.selectExpr(*PANEL_KEY, "row_pos", *carry, "cells.*")


def explode_owners(df: DataFrame) -> DataFrame:
    """Explode to one row per owner ``slot``, zipping the five owner arrays by position and cycling shorter ones."""
    max_size_sql = (
        f"greatest(1, {', '.join(f'size({name})' for name in OWNER_ARRAY_COLUMNS)})"
    )
    key_cols = [*PANEL_KEY, "row_pos", "slot"]
    return df.selectExpr(
        "*", f"explode(sequence(0, {max_size_sql} - 1)) AS slot"
    ).selectExpr(
        *key_cols,
        *[name for name in df.columns if name not in key_cols + OWNER_ARRAY_COLUMNS],
        *[
            f"get({name}, slot % greatest(size({name}), 1)) AS {name}"
            for name in OWNER_ARRAY_COLUMNS
        ],
    )
