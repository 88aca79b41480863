"""Resolve each company's parents for every study year, preferring the registry and falling back to the model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from ownerline.functions.cells import non_empty
from ownerline.functions.periods import study_years
from ownerline.operators.skew import splittable_join
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import materialize

_COMPANY_YEAR_KEY = ["bvd_id", "year"]


def _collect_parent_names(
    control_links: DataFrame, panel: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return distinct parent names per company-year from both sources, with each source's last ID and country."""
    registry_parents = control_links.selectExpr(
        "true AS by_registry",
        "bvd_id_number AS bvd_id",
        "year_of_control AS year",
        "orbis_controlling_name AS parent_name",
        "row_no",
        "controlling_bvd_id AS id",
        "string(NULL) AS country",
    )
    model_parents = panel.selectExpr(
        "false",
        *_COMPANY_YEAR_KEY,
        "parent_company_name_orbis",
        "source_row",
        "parent_bvd_id",
        "parent_company_country",
    )
    all_parents = registry_parents.union(model_parents).where(non_empty("parent_name"))
    return (
        all_parents.where(col("year").between(study.first_year, study.last_year))
        .groupBy(*_COMPANY_YEAR_KEY, "parent_name")
        .agg(
            expr("any(by_registry) AS in_registry"),
            expr("any(NOT by_registry) AS in_model"),
            expr(
                "max_by(id, if(by_registry AND id <> '', row_no, NULL)) AS registry_id"
            ),
            expr(
                "max_by(id, if(NOT by_registry AND id <> '', row_no, NULL)) AS model_id"
            ),
            expr("max_by(country, if(country <> '', row_no, NULL)) AS parent_country"),
        )
    )


def combine_parents(
    companies: DataFrame,
    control_links: DataFrame,
    panel: DataFrame,
    dictionary: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Return one row per company, year and parent with its ``origin``: registry, model, or none if there is no parent.

    ``panel`` must contain a single model's rows, with ``source_row`` defining their order. Parent IDs missing from
    the selected source are looked up in ``dictionary``. A year is ``disputed`` if both sources list parents and the
    names differ.
    """
    candidates = materialize(_collect_parent_names(control_links, panel, study))
    year_flags = candidates.groupBy(*_COMPANY_YEAR_KEY).agg(
        expr("any(in_registry) AS is_registered"),
        expr(
            "any(in_registry) AND any(in_model) AND any(in_registry <> in_model) AS disputed"
        ),
    )
    selected = splittable_join(candidates, year_flags, _COMPANY_YEAR_KEY).where(
        "in_registry OR NOT is_registered"
    )
    id_lookup = dictionary.selectExpr("name AS parent_name", "bvd_id AS known_id")
    parents = splittable_join(
        splittable_join(selected, companies, ["bvd_id"]),
        id_lookup,
        ["parent_name"],
        "left",
    )
    with_parents = parents.selectExpr(
        *_COMPANY_YEAR_KEY,
        "parent_name",
        "if(in_registry, 'registry', 'model') AS origin",
        "coalesce(if(in_registry, registry_id, model_id), known_id) AS parent_bvd_id",
        "parent_country",
        "disputed",
    )
    year_spine = companies.select("bvd_id", explode(study_years(study)).alias("year"))
    without_parents = year_spine.join(
        year_flags, _COMPANY_YEAR_KEY, "left_anti"
    ).selectExpr(*_COMPANY_YEAR_KEY, "'none' AS origin", "false AS disputed")
    return with_parents.unionByName(without_parents, allowMissingColumns=True)
