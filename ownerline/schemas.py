"""Schema definitions for all input and published tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


PANEL_KEY = ["bvd_id", "model"]
RESPONSE_KEY = ["bvd_id", "model", "stage"]
COMPANY_YEAR_KEY = ["model", "bvd_id", "year"]
TOKEN_COUNT_COLUMNS = ["input_tokens", "cached_tokens", "output_tokens"]

FIRM_YEARS_SCHEMA = {
    "row_no": "bigint",
    "bvd_id_number": "string",
    "old_bvdidnumber": "string",
    "companycode": "string",
    "year": "int",
    "companyname": "string",
    "name_internat": "string",
    "type_of_entity": "string",
    "size_category": "string",
    "listed_delisted_unlisted": "string",
}

CONTROL_LINKS_SCHEMA = {
    "row_no": "bigint",
    "bvd_id_number": "string",
    "controlling_bvd_id": "string",
    "year_of_control": "int",
    "orbis_controlling_name": "string",
    "controlling_firm_name": "string",
    "start_year": "double",
    "end_year": "double",
}

OWNERSHIP_NAMES_SCHEMA = {
    "row_no": "bigint",
    "bvd_id_number": "string",
    "companyname": "string",
    "controlling_bvd_id": "string",
    "orbis_controlling_name": "string",
}

# A directory of small files, stored as one row per file.
FILES_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content": "string",
}

OUTPUT_ITEMS_DDL = "array<struct<type: string, content: array<struct<text: string>>>>"

MODEL_CALLS_SCHEMA = {
    "call_id": "bigint",
    "bvd_id": "string",
    "model": "string",
    "stage": "string",
    "requested_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
    "elapsed_s": "double",
    "error": "string",
    "response": f"struct<output: {OUTPUT_ITEMS_DDL}, "
    "usage: struct<input_tokens: bigint, cached_tokens: bigint, output_tokens: bigint>>",
}

REFRESH_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "bvd_id": "string",
    "model": "string",
    "stage": "string",
    "requested_at": "timestamp_ntz",
    "note": "string",
}

NAME_REVIEWS_SCHEMA = {
    "review_id": "bigint",
    "stated_name": "string",
    "registry_name": "string",
    "same_company": "int",
}

SOURCE_PAGES_SCHEMA = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "html": "string",
}

RESEARCH_REPORTS_SCHEMA = {
    "report_id": "bigint",
    "bvd_id": "string",
    "model": "string",
    "text": "string",
}

MASTER_SCHEMA = {
    "bvd_id": "string",
    "year": "int",
    "company_name": "string",
    "company_international_name": "string",
    "type_of_entity": "string",
    "category_public": "string",
    "parent_bvd_id": "string",
    "parent_company_name_orbis": "string",
    "parent_company_name": "string",
    "parent_company_start_year_ownership": "int",
    "parent_company_end_year_ownership": "int",
}

PANEL_SCHEMA = {
    "bvd_id": "string",
    "year": "int",
    "establishment_year": "int",
    "company_name_orbis": "string",
    "company_name": "string",
    "company_international_name": "string",
    "parent_company_name_orbis": "string",
    "parent_bvd_id": "string",
    "parent_company_ownership_years": "string",
    "parent_company_country": "string",
    "jv": "int",
    "guo": "string",
    "guo_bvd_id": "string",
    "guo_country": "string",
    "guo_fav_india": "string",
    "guo_fav_india_bvd_id": "string",
    "sources": "string",
}

PANEL_RELEASE_SCHEMA = {"row_no": "bigint", "model": "string", **PANEL_SCHEMA}

# ``row_pos`` is the row's position in the answer; ``slot`` is the index into that row's owner arrays.
FORMATTED_PANEL_SCHEMA = {
    "model": "string",
    "row_pos": "int",
    "slot": "int",
    **PANEL_SCHEMA,
}

# Consolidated panel rows, with each row's source file and position in that file.
FILE_ROWS_SCHEMA = {"file_name": "string", "row_pos": "int", **PANEL_SCHEMA}

BAD_FILES_SCHEMA = {"file_name": "string", "status": "string", "content": "string"}
BAD_ANSWERS_SCHEMA = {
    "bvd_id": "string",
    "model": "string",
    "reason": "string",
    "missing": "array<string>",
    "content": "string",
}

# Per-company outcome of a run.
OUTCOMES_SCHEMA = {
    "bvd_id": "string",
    "model": "string",
    "status": "string",
    "reason": "string",
    "calls": "int",
    "panel_rows": "bigint",
}

# A stored response. ``content`` is the full JSON envelope; a failed call has an ``error`` instead.
# ``run_no`` identifies the run that made the call, and is null for imported responses.
RESPONSES_SCHEMA = {
    "bvd_id": "string",
    "model": "string",
    "stage": "string",
    "saved_at": "timestamp_ntz",
    "call_id": "bigint",
    "elapsed_s": "double",
    "error": "string",
    "prompt_hash": "string",
    "run_no": "bigint",
    "input_tokens": "bigint",
    "cached_tokens": "bigint",
    "output_tokens": "bigint",
    "content": "string",
}

# Composite key that uniquely identifies a billable call.
CALL_KEY_SCHEMA = {
    name: RESPONSES_SCHEMA[name]
    for name in ("bvd_id", "model", "stage", "prompt_hash", "run_no")
}

# Tracking state for a response file. Deleting the file permanently invalidates responses that predate commit
# ``withdrawn_before``, and ``awaits_redo`` stays true until the company has been reprocessed.
TRACKED_FILES_SCHEMA = {
    "bvd_id": "string",
    "model": "string",
    "stage": "string",
    "is_present": "boolean",
    "withdrawn_before": "bigint",
    "awaits_redo": "boolean",
}

# Fields of the per-year table requested from the model. Owner fields may hold a scalar or an array.
ANSWER_SCHEMA = {
    "year": "int",
    "company_name": "string",
    "company_international_name": "string",
    "establishment_year": "int",
    "JV": "int",
    "sources": "string",
    "parent_company_name_orbis": "array<string>",
    "parent_company_country": "array<string>",
    "GUO": "array<string>",
    "GUO_country": "array<string>",
    "parent_company_ownership_years": "array<string>",
}
OWNER_ARRAY_COLUMNS = [
    key.lower() for key, dtype in ANSWER_SCHEMA.items() if dtype == "array<string>"
]

# Maps each owner name column in the panel to its ID column.
OWNER_ID_COLUMNS = {
    "parent_company_name_orbis": "parent_bvd_id",
    "guo": "guo_bvd_id",
    "guo_fav_india": "guo_fav_india_bvd_id",
}

# Column names are lowercase in tables; published files use the casing below.
PUBLISHED_HEADERS = (
    "BVD_ID",
    "parent_BVD_ID",
    "JV",
    "GUO",
    "GUO_BVD_ID",
    "GUO_country",
    "GUO_fav_India",
    "GUO_fav_India_BVD_ID",
)


def published_header(column: str) -> str:
    return next(
        (header for header in PUBLISHED_HEADERS if header.lower() == column), column
    )


INPUT_TABLE_SCHEMAS = {
    "firm_years": FIRM_YEARS_SCHEMA,
    "control_links": CONTROL_LINKS_SCHEMA,
    "ownership_names": OWNERSHIP_NAMES_SCHEMA,
    "response_files": FILES_SCHEMA,
    "panel_files": FILES_SCHEMA,
    "model_calls": MODEL_CALLS_SCHEMA,
    "panel_release": PANEL_RELEASE_SCHEMA,
    "refresh_requests": REFRESH_REQUESTS_SCHEMA,
    "name_reviews": NAME_REVIEWS_SCHEMA,
    "source_pages": SOURCE_PAGES_SCHEMA,
    "research_reports": RESEARCH_REPORTS_SCHEMA,
}
