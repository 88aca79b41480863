"""Transform decoded answers into a cleaned company-year-owner panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from ownerline.operators.answers import answer_rows, explode_owners, parse_answers
from ownerline.operators.dictionary import with_ids_by_name
from ownerline.operators.frames import tokens_to_null
from ownerline.operators.skew import splittable_join
from ownerline.schemas import (
    FORMATTED_PANEL_SCHEMA,
    OWNER_ID_COLUMNS,
    PANEL_SCHEMA,
    PANEL_KEY,
)
from ownerline.session import get_task_count
from ownerline.settings import DEFAULT_STUDY, StudyConfig

_KNOWN_BEFORE_ESTABLISHMENT = ("bvd_id", "year", "establishment_year", "sources")
_COUNTRY_COLUMNS = ["parent_company_country", "guo_country"]


def preferred_owner(country: str = DEFAULT_STUDY.country, ties: str = "last") -> Column:
    """Return each row's ultimate owner, preferring owners from ``country``.

    All rows in a year use that year's last domestic owner, falling back to their own if there is none. With
    ``ties="keep"``, domestic rows also keep their own owner. Window partitions never span more than one answer.
    """
    if ties not in ("last", "keep"):
        raise ValueError(f"ties must be 'last' or 'keep', not {ties!r}")
    is_domestic = col("guo_country") == country
    year_window = Window.partitionBy(*PANEL_KEY, "year")
    last_domestic = F.max(when(is_domestic, expr("struct(row_pos, slot, guo)"))).over(
        year_window
    )
    preferred = coalesce(last_domestic["guo"], "guo")
    return (
        preferred
        if ties == "last"
        else when(is_domestic, col("guo")).otherwise(preferred)
    )


def mask_before_establishment(panel: DataFrame) -> DataFrame:
    """Null out company attributes for years before establishment, without dropping rows."""
    masked_columns = [
        name for name in PANEL_SCHEMA if name not in _KNOWN_BEFORE_ESTABLISHMENT
    ]
    return panel.withColumns(
        {
            name: expr(f"if(year < establishment_year, NULL, {name})")
            for name in masked_columns
        }
    )


def placeholders_to_null(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Replace the model's missing-value placeholders with null in non-key columns."""
    return tokens_to_null(
        panel,
        study.placeholders,
        [name for name in panel.columns if name not in PANEL_KEY],
    )


def standardize_countries(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Replace country aliases with their canonical names, matching whole values only."""
    return panel.replace(dict(study.country_aliases), subset=_COUNTRY_COLUMNS)


def _select_registry_names(registry_names: DataFrame) -> DataFrame:
    return registry_names.selectExpr(
        "bvd_id", "company_name AS company_name_orbis", "true AS is_known"
    )


def _reject_unknown_companies(answers: DataFrame) -> DataFrame:
    validation_columns = {
        "reason": expr("if(is_known, reason, 'unknown_company')"),
        "missing": expr("if(is_known, missing, NULL)"),
        "rows": expr("if(is_known, rows, NULL)"),
    }
    return answers.withColumns(validation_columns).drop("is_known")


def attach_registry_name(answers: DataFrame, registry_names: DataFrame) -> DataFrame:
    """Add ``company_name_orbis`` from the registry's first ``names``, and reject the answers of other companies."""
    return _reject_unknown_companies(
        splittable_join(
            answers, _select_registry_names(registry_names), ["bvd_id"], "left"
        )
    )


def clear_accepted_content(answers: DataFrame) -> DataFrame:
    """Null out the raw ``content`` of accepted answers. Rejected answers keep it for quarantine."""
    return answers.withColumn("content", expr("if(reason IS NULL, NULL, content)"))


def validate_answers(responses: DataFrame, registry_names: DataFrame) -> DataFrame:
    """Parse each response envelope into ``rows`` if valid, or a ``reason`` and the raw ``content`` if rejected.

    Registry names are joined before parsing to avoid shuffling envelopes together with their decoded rows. Each
    company has one answer per model, and the output of ``current_responses`` is already partitioned this way.
    """
    partitioned = responses.repartition(
        get_task_count(responses.sparkSession), "bvd_id"
    )
    answers = _reject_unknown_companies(
        parse_answers(
            partitioned.join(_select_registry_names(registry_names), "bvd_id", "left")
        )
    )
    return clear_accepted_content(answers).select(
        *responses.columns, "reason", "missing", "rows", "company_name_orbis"
    )


def resolved_rows(
    answers: DataFrame,
    dictionary: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Explode validated answers into uncleaned owner rows, adding the preferred owner and all owner IDs."""
    owner_names = expr("flatten(concat(rows.parent_company_name_orbis, rows.guo))")
    valid_answers = with_ids_by_name(
        answers.where("reason IS NULL"), PANEL_KEY, owner_names, dictionary
    )
    owners = explode_owners(
        answer_rows(valid_answers, carry=("company_name_orbis", "ids", *carry))
    )
    owners = owners.withColumn("guo_fav_india", preferred_owner(study.country))
    id_columns = {
        column: expr(f"ids[{name}]") for name, column in OWNER_ID_COLUMNS.items()
    }
    return owners.withColumns(id_columns).selectExpr(*carry, *FORMATTED_PANEL_SCHEMA)


def format_answers(
    answers: DataFrame,
    dictionary: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Build the cleaned panel from validated answers. Expects at most one answer per company and model.

    ``answers`` is read twice, so pass a materialized table. IDs are resolved before any cleaning.
    """
    masked = mask_before_establishment(resolved_rows(answers, dictionary, study, carry))
    return standardize_countries(placeholders_to_null(masked, study), study)
