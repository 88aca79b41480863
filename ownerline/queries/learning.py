"""Machine learning models trained on the registry, the panel and manual review labels."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.learning import (
    control_change,
    name_match,
    owner_country,
    ownership_paths,
)
from ownerline.sources.tables import read_for_parsing, read_table


def learned_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manually labeled pairs to match LLM-generated company names to registry names."""
    return name_match.learned_name_match(
        read_for_parsing(spark, data_dir, "name_reviews")
    )


def impute_owner_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a parent company's country from its name to impute values missing from the LLM output."""
    return owner_country.impute_owner_country(
        read_table(spark, data_dir, "panel_release")
    )


def predict_control_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which companies will change controllers next year, to prioritize them for paid research."""
    tables = (
        read_table(spark, data_dir, name) for name in ("control_links", "firm_years")
    )
    return control_change.predict_control_change(*tables)


def cluster_ownership_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by their foreign ownership trajectory over the study period."""
    return ownership_paths.cluster_ownership_paths(
        read_table(spark, data_dir, "panel_release")
    )
