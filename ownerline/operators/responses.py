"""Parse the keys and JSON envelopes of stored model responses, and resolve the latest version of each."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, lit, when

from ownerline.functions.costs import cost_usd
from ownerline.functions.json_text import (
    VARIANT_PARSER_BYTES,
    as_list,
    as_number,
    as_object,
    cell_as_text,
    let,
    parse_strict_json,
    parse_strict_variant,
)
from ownerline.operators.frames import with_columns_evaluated_once, conform_to_schema
from ownerline.operators.skew import prevent_broadcast
from ownerline.schemas import (
    OUTPUT_ITEMS_DDL,
    RESPONSE_KEY,
    RESPONSES_SCHEMA,
    TOKEN_COUNT_COLUMNS,
)
from ownerline.settings import PRICES, STAGE_TOOLS, TokenRates

_FILE_NAME_PATTERN = rf"(?s)\A(.+)_([^_]+)_({'|'.join(STAGE_TOOLS)})\.json\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_USAGE_SCHEMA = (
    f"struct<{', '.join(f'{count}: variant' for count in TOKEN_COUNT_COLUMNS)}>"
)
_ENVELOPE_FIELDS = f"timestamp: string, response: struct<output: {OUTPUT_ITEMS_DDL}, usage: {_USAGE_SCHEMA}>"


def with_response_key(files: DataFrame, keep_misnamed: bool = False) -> DataFrame:
    """Add the key columns parsed from file names of the form ``{bvd_id}_{model}_{stage}.json``.

    Other files are dropped, or get a null key if ``keep_misnamed`` is set.
    """
    key_exprs = [
        f"nullif(regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    ]
    files = (
        files
        if keep_misnamed
        else files.where(col("file_name").rlike(_FILE_NAME_PATTERN))
    )
    return files.selectExpr(
        "*", *[f"{expr} AS {name}" for expr, name in zip(key_exprs, RESPONSE_KEY)]
    )


def response_file_name() -> Column:
    return F.expr("concat(bvd_id, '_', model, '_', stage, '.json')")


def filter_stage_files(files: DataFrame, stage: str) -> DataFrame:
    """Return the validly named files for a stage, with their key columns."""
    return with_response_key(files.where(col("file_name").endswith(f"_{stage}.json")))


def _envelope_facts_sql(
    timestamp: str, response: str, texts: str, token_count_sql: Callable[[str], str]
) -> str:
    token_counts = ", ".join(
        f"try_cast(to_json({token_count_sql(name)}) AS bigint) AS {name}"
        for name in TOKEN_COUNT_COLUMNS
    )
    written_at = f"try_cast(regexp_extract({timestamp}, r'{_ISO_TIMESTAMP_PATTERN}', 0) AS timestamp_ntz) AS written_at"
    envelope_struct = f"struct({response} IS NOT NULL AS has_response, {texts} AS texts, {written_at}, {token_counts})"
    return f"if(whole IS NULL, NULL, {envelope_struct})"


def _single_pass_parse_sql() -> str:
    texts = "transform(whole.response.output, item -> get(item.content, 0).text)"
    envelope_struct = _envelope_facts_sql(
        "whole.timestamp",
        "whole.response",
        texts,
        lambda name: f"whole.response.usage.{name}",
    )
    return let(
        envelope_struct,
        whole=f"try_cast({parse_strict_variant('content')} AS struct<{_ENVELOPE_FIELDS}>)",
    )


def _level_by_level_parse_sql() -> str:
    def get_field(node: str, key: str) -> str:
        return let(f"{as_object('node', [key])}.{key}", node=node)

    first_content = let(
        f"get({as_list('node')}, 0)", node=f"{as_object('item', ['content'])}.content"
    )
    text = let(cell_as_text("node"), node=get_field(first_content, "text"))
    envelope_struct = _envelope_facts_sql(
        "substr(whole.timestamp, 2)",
        "reply",
        f"transform({as_list('reply.output')}, item -> {text})",
        lambda name: as_number(f"{as_object('reply.usage', [name])}.{name}"),
    )
    root = let(
        as_object("node", ["timestamp", "response"]), node=parse_strict_json("content")
    )
    return let(
        envelope_struct,
        whole=root,
        reply=as_object("whole.response", ["output", "usage"]),
    )


def parse_envelopes(
    responses: DataFrame, at_once_bytes: int = VARIANT_PARSER_BYTES
) -> DataFrame:
    """Parse each ``content`` value once and add the envelope fields as columns.

    ``is_readable`` is true if the content is a single complete JSON object, and ``has_response`` if that contains a
    response object. ``texts`` has one element per output item: the text of the item's first content element, or null.
    ``written_at`` and the three token counts are null when missing or invalid.

    Envelopes larger than ``at_once_bytes`` are parsed one nesting level at a time, which is slower but equivalent.
    """
    envelope = f"if(octet_length(content) > {at_once_bytes}, {_level_by_level_parse_sql()}, {_single_pass_parse_sql()})"
    parsed = with_columns_evaluated_once(
        responses.drop(*TOKEN_COUNT_COLUMNS), envelope=F.expr(envelope)
    )
    return parsed.selectExpr(
        "* EXCEPT (envelope)",
        "envelope IS NOT NULL AS is_readable",
        "envelope.has_response IS TRUE AS has_response",
        *[f"envelope.{name}" for name in ("texts", "written_at", *TOKEN_COUNT_COLUMNS)],
    )


def extract_response_texts(
    responses: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Extract the answer text from output that also contains reasoning and tool-call items.

    A research answer is the first non-null text of a response; a structuring answer is the text of its second item.
    """
    return parse_envelopes(responses).selectExpr(
        *RESPONSE_KEY,
        "int(nullif(array_position(transform(texts, text -> text IS NOT NULL), true), 0) - 1) AS first_pos",
        "get(array_compact(texts), 0) AS first_text",
        "get(texts, 1) AS second_text",
        *carry,
    )


def compute_response_costs(
    responses: DataFrame, prices: Mapping[str, TokenRates] = PRICES
) -> DataFrame:
    """Return the token counts and USD cost of every envelope that contains a response."""
    token_counts = [f"coalesce({name}, 0) AS {name}" for name in TOKEN_COUNT_COLUMNS]
    usage = (
        parse_envelopes(responses)
        .where("has_response")
        .selectExpr(*RESPONSE_KEY, *token_counts)
    )
    return usage.withColumn("cost_usd", cost_usd(prices))


def validate_response_files(files: DataFrame) -> DataFrame:
    """Return each response file with its validation ``status`` and, if that is ``ok``, its envelope metadata."""
    status = F.expr(
        "CASE WHEN bvd_id IS NULL THEN 'bad_name' WHEN NOT is_readable THEN 'unreadable' "
        "WHEN NOT has_response THEN 'no_response' ELSE 'ok' END"
    )
    metadata_exprs = {"saved_at": "written_at", "output_items": "array_size(texts)"} | {
        name: name for name in TOKEN_COUNT_COLUMNS
    }
    validated = parse_envelopes(
        with_response_key(files, keep_misnamed=True)
    ).withColumn("status", status)
    return validated.selectExpr(
        "file_name",
        "status",
        *RESPONSE_KEY,
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in metadata_exprs.items()
        ],
        "modified_at",
        "content",
    )


def replies_to_records(replies: DataFrame) -> DataFrame:
    """Convert replies to storage records, wrapping the ``response`` JSON in an envelope timestamped with ``saved_at``."""
    envelope = concat(
        lit('{"timestamp": "'),
        F.expr("replace(string(saved_at), ' ', 'T')"),
        lit('", "response": '),
        F.expr("coalesce(response, 'null')"),
        lit("}"),
    )
    return conform_to_schema(
        replies.withColumn("content", when(col("error").isNull(), envelope)),
        RESPONSES_SCHEMA,
    )


def outcomes_to_replies(outcomes: DataFrame) -> DataFrame:
    """Convert live call outcomes to replies, using the completion time as ``saved_at``."""
    usage_schema = (
        f"usage struct<{', '.join(f'{name}: bigint' for name in TOKEN_COUNT_COLUMNS)}>"
    )
    with_usage = outcomes.withColumn(
        "usage", from_json("result", usage_schema)["usage"]
    )
    return with_usage.selectExpr(
        "* EXCEPT (result, usage)",
        "usage.*",
        "result AS response",
        "finished_at AS saved_at",
    )


def call_log_to_replies(model_calls: DataFrame) -> DataFrame:
    """Convert the service's call log rows to replies, using the log time as ``saved_at``."""
    return model_calls.selectExpr(
        *RESPONSE_KEY,
        "call_id",
        "logged_at AS saved_at",
        "elapsed_s",
        "error",
        "response.usage.*",
        "to_json(response, map('ignoreNullFields', 'false')) AS response",
    )


def merge_latest_records(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming records into the current ones, returning the latest record per key and the ``action`` taken.

    Records are ranked by ``saved_at``. Ties prefer a call over an imported file, then the higher call ID, so the
    result is independent of arrival order. ``versions`` counts the distinct candidate records.
    """
    candidates = current.withColumn("is_current", lit(True)).unionByName(
        incoming.where("error IS NULL").withColumn("is_current", lit(False))
    )
    value_columns = ", ".join(
        name for name in candidates.columns if name not in RESPONSE_KEY
    )
    latest = candidates.groupBy(*RESPONSE_KEY).agg(
        F.expr(
            f"max_by(struct({value_columns}), struct(saved_at, call_id, is_current)) AS winner"
        ),
        F.expr("any(is_current) AS was_stored"),
    )
    # Count versions in a separate aggregation so that only one full response per key and task is shuffled.
    version_counts = candidates.groupBy(*RESPONSE_KEY).agg(
        F.expr("count(DISTINCT struct(call_id)) AS versions")
    )
    action = "CASE WHEN winner.is_current THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action"
    merged = prevent_broadcast(latest).join(version_counts, RESPONSE_KEY)
    return merged.selectExpr(*RESPONSE_KEY, action, "winner.*", "versions").drop(
        "is_current"
    )
