"""The master table: registry rows left-joined to their controllers on company and year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from ownerline.functions.cells import non_empty
from ownerline.operators.frames import (
    best_row,
    blank_to_null,
    conform_to_schema,
    require_columns,
)
from ownerline.operators.skew import (
    find_skewed_keys,
    many_to_many_join,
    prevent_broadcast,
    of_unknown_size,
    splittable_join,
)
from ownerline.schemas import CONTROL_LINKS_SCHEMA, FIRM_YEARS_SCHEMA, MASTER_SCHEMA
from ownerline.sources.scratch import materialize

# Mappings from source column names to master column names.
FIRM_COLUMNS = {
    "row_no": "firm_row_no",
    "bvd_id_number": "bvd_id",
    "year": "year",
    "companyname": "company_name",
    "name_internat": "company_international_name",
    "type_of_entity": "type_of_entity",
    "listed_delisted_unlisted": "category_public",
}
CONTROL_COLUMNS = {
    "row_no": "control_row_no",
    "bvd_id_number": "bvd_id",
    "year_of_control": "year",
    "controlling_bvd_id": "parent_bvd_id",
    "orbis_controlling_name": "parent_company_name_orbis",
    "controlling_firm_name": "parent_company_name",
    "start_year": "parent_company_start_year_ownership",
    "end_year": "parent_company_end_year_ownership",
}
MASTER_WITH_ROW_NUMBERS = {
    "firm_row_no": "bigint",
    "control_row_no": "bigint",
    **MASTER_SCHEMA,
}

CompanyIds = DataFrame | Iterable[str] | None


def clean_firms(firm_years: DataFrame) -> DataFrame:
    """Select the registry columns used by the master and convert blanks to null. Other input columns are optional."""
    require_columns(firm_years, FIRM_COLUMNS, "firm_years")
    conformed = conform_to_schema(
        firm_years, {name: FIRM_YEARS_SCHEMA[name] for name in FIRM_COLUMNS}
    )
    return blank_to_null(conformed.toDF(*FIRM_COLUMNS.values()))


def clean_controllers(control_links: DataFrame) -> DataFrame:
    """Keep control rows with a controller name, converting blanks to null and period bounds to integer years."""
    require_columns(control_links, CONTROL_COLUMNS, "control_links")
    schema = {name: CONTROL_LINKS_SCHEMA[name] for name in CONTROL_COLUMNS} | {
        "start_year": "int",
        "end_year": "int",
    }
    named_rows = conform_to_schema(control_links, schema).where(
        non_empty("orbis_controlling_name")
    )
    return blank_to_null(named_rows.toDF(*CONTROL_COLUMNS.values()))


def _joinable_controllers(control_links: DataFrame, match_nulls: bool) -> DataFrame:
    controllers = clean_controllers(control_links)
    return controllers if match_nulls else controllers.dropna(subset=["bvd_id", "year"])


def _join_by_company(firms: DataFrame, controllers: DataFrame) -> DataFrame:
    """Left join with each company's rows co-located. The year predicate is written so it is not used as a join key."""
    renamed_controllers = prevent_broadcast(
        controllers.withColumnsRenamed(
            {"bvd_id": "controlled_id", "year": "year_of_control"}
        )
    )
    same_company = "coalesce(bvd_id, '') = coalesce(controlled_id, '')"
    same_year = (
        "coalesce(year = year_of_control, year IS NULL AND year_of_control IS NULL)"
    )
    return firms.join(
        renamed_controllers, expr(f"{same_company} AND {same_year}"), "left"
    ).selectExpr(*MASTER_WITH_ROW_NUMBERS)


def _join_by_company_year(firms: DataFrame, controllers: DataFrame) -> DataFrame:
    """Left join on company and year, handling skew on either side.

    Implemented as an inner join plus an anti join because Spark can split a hot key on either side of an inner join,
    but only on the left side of a left outer join.
    """
    join_keys = ["bvd_id", "year"]
    matched = many_to_many_join(firms, controllers, join_keys)
    unmatched = splittable_join(
        firms, controllers.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        *MASTER_WITH_ROW_NUMBERS
    )


def build_master(
    firm_years: DataFrame, control_links: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Left join registry rows to their controllers on company and year. Rows without a controller appear once.

    The join is null-safe, so rows with a null ID or year fan out, and the output is distributed across all tasks.
    Pass ``match_nulls=False`` to leave them unmatched.

    A company's rows repeat its names, so they are co-located to improve compression in downstream shuffles and
    files. Only skewed companies are split across tasks.
    """
    inputs = clean_firms(firm_years), _joinable_controllers(control_links, match_nulls)
    skewed_keys = find_skewed_keys(*inputs, ["bvd_id"], fewest=0)
    if not skewed_keys.rows:
        return _join_by_company(*inputs)
    non_skewed_inputs = (
        splittable_join(df, skewed_keys.frame, ["bvd_id"], "left_anti") for df in inputs
    )
    skewed_inputs = (
        materialize(splittable_join(df, skewed_keys.frame, ["bvd_id"], "left_semi"))
        for df in inputs
    )
    return _join_by_company(*non_skewed_inputs).union(
        _join_by_company_year(*map(of_unknown_size, skewed_inputs))
    )


def master_sizes(
    firm_years: DataFrame, control_links: DataFrame, match_nulls: bool = True
) -> DataFrame:
    """Count each company's master rows, as ``context_rows``, without running the join."""
    tagged_rows = (
        clean_firms(firm_years)
        .selectExpr("bvd_id", "year", "true AS is_firm")
        .unionByName(
            _joinable_controllers(control_links, match_nulls).selectExpr(
                "bvd_id", "year", "false AS is_firm"
            )
        )
    )
    yearly_counts = tagged_rows.groupBy("bvd_id", "year").agg(
        expr("count_if(is_firm) * greatest(count_if(NOT is_firm), 1) AS rows")
    )
    return yearly_counts.groupBy("bvd_id").agg(expr("sum(rows) AS context_rows"))


def sort_for_publication(master: DataFrame) -> DataFrame:
    """Sort by company and year with nulls last, then by input row order."""
    return master.orderBy(
        asc_nulls_last("bvd_id"),
        asc_nulls_last("year"),
        "firm_row_no",
        "control_row_no",
    )


def filter_companies(
    df: DataFrame, ids: CompanyIds, id_column: str = "bvd_id"
) -> DataFrame:
    """Filter to the companies in ``ids``: a list of IDs, a DataFrame with a ``bvd_id`` column, or None for all."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        distinct_ids = (
            ids.where(non_empty("bvd_id"))
            .selectExpr(f"bvd_id AS {id_column}")
            .distinct()
        )
        return splittable_join(df, distinct_ids, [id_column], "left_semi")
    return df.where(col(id_column).isin([ids] if isinstance(ids, str) else list(ids)))


def build_master_for_companies(
    firm_years: DataFrame, control_links: DataFrame, ids: CompanyIds
) -> DataFrame:
    """Build the master table for the given companies, filtering both inputs before the join."""
    return build_master(
        *(
            filter_companies(df, ids, "bvd_id_number")
            for df in (firm_years, control_links)
        )
    )


def companies(firm_years: DataFrame) -> DataFrame:
    """Return the distinct company IDs in the registry."""
    return (
        firm_years.where(non_empty("bvd_id_number"))
        .selectExpr("bvd_id_number AS bvd_id")
        .distinct()
    )


def first_names(firm_years: DataFrame) -> DataFrame:
    """Return each company's name and international name from its earliest registry row, even if they are null."""
    company_names = firm_years.where(non_empty("bvd_id_number")).selectExpr(
        "bvd_id_number AS bvd_id",
        "nullif(companyname, '') AS company_name",
        "nullif(name_internat, '') AS company_international_name",
        "struct(year IS NULL, year, row_no) AS position",
    )
    return best_row(company_names, ["bvd_id"], "position", lowest=True).drop("position")
