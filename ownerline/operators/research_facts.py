"""Extract ownership facts directly from markdown research reports, without a structuring call.

Reports present facts in tables, in field lists under one heading per period, or in prose. All three formats are
normalized to statements with labelled values. Parsing happens within each report's row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ownerline.functions import ownership_prose as prose
from ownerline.functions.cells import bind_once, parse_integer
from ownerline.functions.ownership_prose import PARENT, ULTIMATE, trimmed
from ownerline.operators.frames import with_columns_evaluated_once
from ownerline.schemas import PANEL_KEY
from ownerline.settings import DEFAULT_STUDY, StudyConfig

REPORT_KEY = [*PANEL_KEY, "report_id"]
POSITION = "struct(section_pos, statement_pos, slot)"

# Company names can contain a line break, so a title with a known suffix is matched across it, up to that suffix.
_TITLE_PATTERN = (
    r"(?mi)^# +(?:ownership(?: history)?(?: of |: ))?"
    r"(.+?(?:\r?\n.+?)??(?=[:,–-]? *(?:ownership history|\d{4} ?[-–] ?\d{4}) *$)|(?!ownership history).+)"
)
_ESTABLISHMENT_YEAR_PATTERN = r"(?i)\b(?:established|founded|incorporated) in (\d{4})\b"
# A table row can span multiple lines when a name contains line breaks.
_TABLE_PATTERN = r"(?m)(?:^\|[^\n]*+(?:(?<!\|)\n(?![|\n])[^\n]*+)*+\n?)++"
_FIELD_PATTERN = r"(?m)^[-*] +(\p{L}[\p{L}_() ]*): *([^\n]*)"

# Patterns for classifying column and field labels. The first match takes precedence.
_LABEL_PATTERNS = {
    f"{ULTIMATE}_country": "(?=.*country).*(?:guo|ultimate)",
    f"{PARENT}_country": "(?=.*country).*(?:parent|owner)|country$",
    "founded": ".*(?:establish|found|incorporat)",
    "international_name": ".*(?:international|abroad)",
    "other": ".*(?:bvd|stake|share)",
    "holding_period": "(?=.*(?:year|period)).*(?:parent|owner)",
    "period": ".*(?:year|period)|dates?$|when$",
    ULTIMATE: ".*(?:guo|ultimate)",
    PARENT: ".*(?:parent|owner|owned by|held by)",
    "jv": "jv|joint venture",
}
# Placeholders that reports use for no owner, or for an unknown name or country.
_NO_VALUE_PATTERN = r"(?i)\A(?:[-–—?]*|none|n/a|independent|no (?:direct )?parent(?: company)?|(?:seat )?unknown|not known)\z"


def _classify_label(label: Column) -> Column:
    return coalesce(
        *[
            when(label.rlike(rf"(?i)\A(?:{pattern})"), kind)
            for kind, pattern in _LABEL_PATTERNS.items()
        ]
    )


def _statement_struct(text: Column, kinds: Column, values: Column) -> Column:
    return struct(text.alias("statement"), kinds.alias("kinds"), values.alias("values"))


def _split_cells(row: Column) -> Column:
    return transform(
        split(regexp_replace(trimmed(row), r"\A\||\|\z", ""), r"(?<!\\)\|"), trimmed
    )


def _parse_table_statements(table: Column) -> Column:
    """Parse a markdown table into one statement per row, or null if it has no owner column."""

    def parse_rows(kinds: Column) -> Column:
        rows = F.filter(
            split(table, r"\n(?=\|)"),
            lambda row, index: (index > 0) & row.rlike(r"[^\s|:-]"),
        )
        statements = transform(
            rows, lambda row: _statement_struct(trimmed(row), kinds, _split_cells(row))
        )
        return when(arrays_overlap(kinds, lit([PARENT, ULTIMATE])), statements)

    return transform(
        array(
            transform(_split_cells(substring_index(table, "\n", 1)), _classify_label)
        ),
        parse_rows,
    )[0]


def _parse_field_statement(section: Column, heading: Column) -> Column:
    """Parse a section's fields into one statement, or null if it has no owner field.

    The heading is used as the period when there is no period field.
    """
    labels, values = (
        regexp_extract_all(section, lit(_FIELD_PATTERN), group) for group in (1, 2)
    )
    kinds = array_append(transform(labels, _classify_label), "period")
    statement = _statement_struct(
        trimmed(section), kinds, array_append(transform(values, trimmed), heading)
    )
    return when(arrays_overlap(kinds, lit([PARENT, ULTIMATE])), array(statement))


def _parse_clause_statements(
    clauses: Column, periods: Column, relations: Column, rejection_reasons: Column
) -> Column:
    """Parse each clause into a statement. A clause without a period inherits the previous clause's period.

    A clause that yields no fact gets a rejection reason (``doubt``) instead of owners. So does a clause that inherits
    its verb from one that could not be parsed or that refers to another company.
    """

    def has_verb(index: Column) -> Column:
        return relations[index].isNull() | relations[index]["role"].isNotNull()

    def parse_clause(clause: Column, index: Column) -> Column:
        period = coalesce(
            periods[index],
            when(get(relations, index - 1).isNotNull(), get(periods, index - 1)),
        )
        owners = prose.strip_full_stop(relations[index]["owners"])
        jv = when(clause.contains("joint venture"), "1")

        def build_statement(verb_index: Column) -> Column:
            role = get(relations, verb_index)["role"]
            inherited_reason = nullif(get(rejection_reasons, verb_index), lit("denied"))
            reason = coalesce(
                rejection_reasons[index],
                inherited_reason,
                when(role.isNull(), "unparsed"),
            )
            kinds = array(
                when(reason.isNull(), role), *map(lit, ("doubt", "period", "jv"))
            )
            return _statement_struct(
                prose.strip_continuation_marker(clause),
                kinds,
                array(owners, reason, period, jv),
            )

        last_verb_index = array_max(F.filter(sequence(lit(0), index), has_verb))
        return bind_once(
            when(has_verb(index), index).otherwise(last_verb_index), build_statement
        )

    return transform(clauses, parse_clause)


def extract_company_name() -> Column:
    """Extract the company name from the title of a report's ``text``, or null if there is none."""
    return nullif(
        replace(regexp_extract("text", _TITLE_PATTERN, 1), lit("**")), lit("")
    )


def _extract_statements(
    reports: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    cleaned = with_columns_evaluated_once(
        reports,
        plain=regexp_replace("text", r"\*\*|\r(?=\n)", ""),
        company=extract_company_name(),
    )
    sections = cleaned.select(
        *passthrough_columns,
        regexp_extract("plain", _ESTABLISHMENT_YEAR_PATTERN, 1).alias("founded"),
        "company",
        split("plain", r"\n(?=#)").alias("sections"),
    ).selectExpr(
        "* EXCEPT (sections)", "posexplode(sections) AS (section_pos, section)"
    )
    heading_pattern = r"\A#[^\n]*(?:\n[^\n]*ownership history)?"
    prose_text = regexp_replace(
        "section",
        rf"{heading_pattern}|{_TABLE_PATTERN}|{_FIELD_PATTERN}|https?://\S+",
        "\n\n",
    )
    parsed = with_columns_evaluated_once(sections, clauses=prose.clauses(prose_text))
    parsed = with_columns_evaluated_once(
        parsed,
        claims=transform("clauses", prose.bare_claim),
        periods=transform("clauses", prose.stated_period),
    )
    parsed = with_columns_evaluated_once(
        parsed, relations=transform("claims", prose.stated_relation)
    )
    periods = col("periods")
    relations = col("relations")
    rejection_reasons = transform(
        "claims",
        lambda claim, index: prose.claim_rejection_reason(
            claim, relations[index]["owners"], periods[index], col("company")
        ),
    )
    table_statements = transform(
        regexp_extract_all("section", lit(_TABLE_PATTERN), 0), _parse_table_statements
    )
    field_statements = _parse_field_statement(
        col("section"), regexp_extract("section", r"\A#+ *([^\n]*)", 1)
    )
    clause_statements = _parse_clause_statements(
        col("clauses"), periods, relations, col("doubts")
    )
    statements = flatten(
        array_compact(
            concat(table_statements, array(field_statements, clause_statements))
        )
    )
    exploded = with_columns_evaluated_once(parsed, doubts=rejection_reasons).select(
        *passthrough_columns,
        "founded",
        "section_pos",
        posexplode(statements).alias("statement_pos", "found"),
    )
    return exploded.selectExpr("* EXCEPT (found)", "found.*")


def _get_value(kind: Column | str) -> Column:
    return get("values", array_position("kinds", kind).cast("int") - 1)


def parse_research_facts(
    reports: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Parse each report's ``text`` into one row per statement and owner, preserving the report's other columns.

    ``role`` is parent or guo. ``status`` is ``owner``, or ``no_owner`` for a period reported to have no owner. Names
    and countries are kept verbatim, and open period bounds are null. Ownership clauses are never guessed at or
    dropped: a clause that yields no fact has a null role and keeps its ``statement``. Its status gives the reason:
    ``denied`` (the holding is denied or fell through), ``other_company`` (it concerns another company) or
    ``unparsed`` (the wording was not recognized).
    """
    passthrough_columns = [name for name in reports.columns if name != "text"]
    statements = with_columns_evaluated_once(
        _extract_statements(reports, passthrough_columns),
        period=coalesce(_get_value("period"), _get_value("holding_period")),
    )
    roles = statements.select(
        "*",
        explode_outer(array_intersect(lit([PARENT, ULTIMATE]), "kinds")).alias("role"),
    )
    owners = roles.select(
        "*",
        posexplode_outer(prose.split_owners(_get_value(col("role")))).alias(
            "slot", "owner"
        ),
    )

    def placeholder_to_null(text: Column) -> Column:
        return when(
            ~text.rlike(_NO_VALUE_PATTERN) & ~text.isin(*study.placeholders), text
        )

    name, inline_country = prose.parse_name_and_country(
        placeholder_to_null(col("owner"))
    )
    countries = split(
        _get_value(concat("role", lit("_country"))), r"\s*(?:;|(?<!\bN)/|<br ?/?>)\s*"
    )
    parsed_owners = with_columns_evaluated_once(
        owners,
        name=placeholder_to_null(name),
        country=coalesce(inline_country, get(countries, "slot")),
    )
    return parsed_owners.select(
        *passthrough_columns,
        "section_pos",
        "statement_pos",
        "role",
        "slot",
        coalesce(
            _get_value("doubt"), expr("if(name IS NULL, 'no_owner', 'owner')")
        ).alias("status"),
        col("name").alias("owner"),
        when(col("name").isNotNull(), placeholder_to_null(col("country"))).alias(
            "country"
        ),
        *[
            years.alias(name)
            for name, years in prose.parse_period_years(col("period")).items()
        ],
        _get_value("jv").try_cast("boolean").cast("int").alias("jv"),
        coalesce(
            col("founded").try_cast("int"), parse_integer(_get_value("founded"))
        ).alias("establishment_year"),
        placeholder_to_null(_get_value("international_name")).alias(
            "company_international_name"
        ),
        when(col("role").isNull(), col("statement")).alias("statement"),
    )


def deduplicate_facts(statements: DataFrame) -> DataFrame:
    """Deduplicate ``parse_research_facts`` owners by report, role, name and period, keeping the first non-null country."""
    fact_key = [*REPORT_KEY, "role", "owner", "start_year", "end_year"]
    country = expr(f"min_by(country, if(country IS NULL, NULL, {POSITION})) AS country")
    return (
        statements.where("status = 'owner'")
        .groupBy(*fact_key)
        .agg(country)
        .select(*fact_key[:-2], "country", *fact_key[-2:])
    )
