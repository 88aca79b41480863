"""Entity resolution queries: build the name-to-ID dictionary, then find and resolve unmatched names."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import dictionary, identity, matching, misspellings, similarity
from ownerline.sources.tables import read_table

NAME_MENTIONS_SQL = """
SELECT * FROM (
    SELECT row_no, companyname AS name, bvd_id_number AS bvd_id, 'company' AS origin FROM ownership_names
    UNION ALL SELECT row_no, orbis_controlling_name, controlling_bvd_id, 'controller' FROM ownership_names)
WHERE name <> '' AND bvd_id <> ''
"""

_NORMAL_NAME_SQL = r"""
coalesce(array_to_string([
    word FOR word IN regexp_extract_all(replace(lower(nfc_normalize(name)), '.', ''), '[\p{L}\p{M}\p{Nd}]+')
    IF word NOT IN ('ltd', 'limited', 'pvt', 'private', 'co', 'corp', 'corporation', 'inc', 'and')], ' '), '')
"""


def build_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct name-ID pairs used to build the dictionary, with first row numbers and mention counts."""
    return dictionary.aggregate_name_pairs(
        read_table(spark, data_dir, "ownership_names")
    )


NAME_PAIRS_SQL = f"""
SELECT name, bvd_id, origin, min(row_no) AS since_row, count(*) AS mentions FROM ({NAME_MENTIONS_SQL}) GROUP BY ALL
"""


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company or controller name to a single ID."""
    return dictionary.build_name_dictionary(
        read_table(spark, data_dir, "ownership_names")
    )


NAME_DICTIONARY_SQL = f"""
SELECT name, bvd_id, origin FROM ({NAME_PAIRS_SQL})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY origin = 'company', since_row DESC) = 1
"""


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that map to multiple IDs, where the dictionary silently picks one."""
    return dictionary.find_ambiguous_names(
        read_table(spark, data_dir, "ownership_names")
    )


AMBIGUOUS_NAMES_SQL = f"""
SELECT name, count(DISTINCT m.bvd_id)::INT AS id_count, list_sort(list(DISTINCT m.bvd_id)) AS ids,
       d.bvd_id AS chosen_id, first(m.bvd_id ORDER BY pairs DESC, m.bvd_id) AS commonest_id,
       count(DISTINCT m.origin) = 2 AND NOT bool_or(m.origin = 'company' AND m.bvd_id = d.bvd_id) AS overridden
FROM (SELECT *, count(*) OVER (PARTITION BY name, bvd_id) AS pairs FROM ({NAME_MENTIONS_SQL})) m
JOIN ({NAME_DICTIONARY_SQL}) d USING (name)
GROUP BY name, d.bvd_id HAVING id_count > 1
"""


def find_unresolved_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owner names missing from the dictionary, ranked by the number of affected companies."""
    return matching.rank_unresolved_owners(
        read_table(spark, data_dir, "panel_release"), name_dictionary(spark, data_dir)
    )


UNRESOLVED_OWNERS_SQL = f"""
SELECT name, count(*) FILTER (is_parent) AS parent_rows, count(*) FILTER (NOT is_parent) AS guo_rows,
       count(DISTINCT bvd_id) AS companies, min(year) AS first_year, max(year) AS last_year,
       rank() OVER (ORDER BY count(DISTINCT bvd_id) DESC) AS name_rank
FROM (SELECT bvd_id, year, unnest([parent_company_name_orbis, guo]) AS name, unnest([true, false]) AS is_parent
      FROM panel_release)
WHERE name <> '' AND name NOT IN (SELECT name FROM ({NAME_DICTIONARY_SQL}))
GROUP BY name
"""


def _load_unresolved_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    name_lookup = name_dictionary(spark, data_dir)
    return (
        matching.find_unresolved_names(
            read_table(spark, data_dir, "panel_release"), name_lookup
        ),
        name_lookup,
    )


def resolve_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve owner names that differ from a dictionary entry only by case, punctuation or legal form."""
    return matching.resolve_normalized(
        *_load_unresolved_and_dictionary(spark, data_dir)
    )


RESOLVE_NORMALIZED_NAMES_SQL = f"""
SELECT name, normal_name, count(DISTINCT id)::INT AS candidates, if(candidates = 1, min(id), NULL) AS bvd_id
FROM (SELECT name, {_NORMAL_NAME_SQL} AS normal_name FROM ({UNRESOLVED_OWNERS_SQL}))
LEFT JOIN (SELECT bvd_id AS id, {_NORMAL_NAME_SQL} AS form FROM ({NAME_DICTIONARY_SQL}))
    ON form = normal_name AND form <> ''
GROUP BY name, normal_name
"""


def fuzzy_owner_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unresolved owner name to the nearest dictionary name within an edit distance of 2."""
    return misspellings.find_nearest_names(
        *_load_unresolved_and_dictionary(spark, data_dir)
    )


def resolve_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each parent name to the ID recorded for it in the year closest to the panel year."""
    return matching.resolve_by_year(
        *(
            read_table(spark, data_dir, name)
            for name in ("panel_release", "control_links")
        )
    )


RESOLVE_NAMES_BY_YEAR_SQL = """
WITH evidence AS (
    SELECT orbis_controlling_name AS name, year_of_control AS evidence_year, controlling_bvd_id AS owner_id,
           count(*) AS sightings, count(*) OVER (PARTITION BY name, evidence_year) - 1 AS rivals
    FROM control_links WHERE controlling_bvd_id <> '' AND year_of_control IS NOT NULL GROUP BY 1, 2, 3
)
SELECT name, year, evidence_year, owner_id, coalesce(sightings, 0) AS evidence_rows,
       coalesce(rivals, 0)::INT AS rival_ids
FROM (SELECT DISTINCT parent_company_name_orbis AS name, year FROM panel_release WHERE name <> '' AND year IS NOT NULL)
LEFT JOIN evidence USING (name)
QUALIFY row_number() OVER (PARTITION BY name, year
                           ORDER BY abs(evidence_year - year), evidence_year, sightings DESC, owner_id) = 1
"""


def find_similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry companies with near-duplicate names, which may indicate paying to research one company twice."""
    return similarity.find_similar_companies(read_table(spark, data_dir, "firm_years"))


def resolve_id_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former company ID to its current ID, following ID changes transitively."""
    return identity.resolve_current_ids(read_table(spark, data_dir, "firm_years"))


ID_SUCCESSION_SQL = """
WITH RECURSIVE steps AS (
    SELECT old_bvdidnumber AS old_id, count(DISTINCT bvd_id_number)::INT AS successors,
           first(bvd_id_number ORDER BY year DESC NULLS LAST, row_no DESC) AS next_id
    FROM firm_years WHERE old_bvdidnumber <> '' AND bvd_id_number <> '' AND old_bvdidnumber <> bvd_id_number GROUP BY 1
), walks AS (
    SELECT old_id, next_id AS current_id, [old_id] AS visited FROM steps
    UNION ALL
    SELECT w.old_id, s.next_id, list_append(visited, s.old_id) FROM walks w JOIN steps s ON s.old_id = w.current_id
    WHERE NOT list_contains(visited, s.old_id)
)
SELECT steps.*, current_id, len(visited)::INT AS hops, current_id IS NULL AS loops
FROM steps LEFT JOIN (FROM walks WHERE current_id NOT IN (SELECT old_id FROM steps)) USING (old_id)
"""


def cluster_owner_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants and IDs into entities, linking records that share a name or an ID."""
    return identity.cluster_aliases(
        *(
            read_table(spark, data_dir, name)
            for name in ("ownership_names", "control_links")
        )
    )
