"""Graph queries on the yearly control networks."""

from pyspark.sql import DataFrame, SparkSession

from ownerline.operators import network
from ownerline.sources.tables import read_table


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate owners per year by traversing the registry's control links to the root nodes."""
    return network.find_ultimate_owners(read_table(spark, data_dir, "control_links"))


def indirect_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each controller's direct and indirect holdings and hierarchy depth per year."""
    return network.compute_indirect_holdings(
        read_table(spark, data_dir, "control_links")
    )


def business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies and controllers into the connected components of each year's control network."""
    return network.find_business_groups(read_table(spark, data_dir, "control_links"))


def control_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-holdings: sets of companies that control one another in the same year."""
    return network.find_control_cycles(read_table(spark, data_dir, "control_links"))


def guo_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each global ultimate owner (GUO) in the panel against the registry's control chain."""
    return network.check_guo_chains(
        *(
            read_table(spark, data_dir, name)
            for name in ("panel_release", "control_links")
        )
    )


def owner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's yearly influence score by propagating weight from companies to their controllers."""
    return network.compute_owner_influence(read_table(spark, data_dir, "control_links"))
