"""Company reference data for the enrichment jobs, backed by the raw registry tables or a prebuilt master."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ownerline.operators import master
from ownerline.operators.frames import best_row
from ownerline.operators.master import CompanyIds, filter_companies
from ownerline.plans.master import import_master
from ownerline.sources.scratch import materialize


@dataclass(frozen=True)
class Registry:
    """The three raw registry tables. If ``match_nulls`` is false, rows with a null ID or year match no controllers."""

    firm_years: DataFrame
    control_links: DataFrame
    ownership_names: DataFrame
    match_nulls: bool = True

    def of(self, company_ids: CompanyIds) -> "Registry":
        """Filter firm and control rows to the given companies. All names are kept, as any may belong to an owner."""
        firms, links = (
            filter_companies(table, company_ids, "bvd_id_number")
            for table in (self.firm_years, self.control_links)
        )
        return replace(self, firm_years=firms, control_links=links)

    def companies(self) -> DataFrame:
        return master.companies(self.firm_years)

    def first_names(self) -> DataFrame:
        return master.first_names(self.firm_years)

    def master_rows(self) -> DataFrame:
        return master.build_master(
            self.firm_years, self.control_links, self.match_nulls
        )

    def master_sizes(self) -> DataFrame:
        return master.master_sizes(
            self.firm_years, self.control_links, self.match_nulls
        )


@dataclass(frozen=True)
class MasterRegistry:
    """A registry backed by a prebuilt master instead of its two source tables, with the same methods as ``Registry``."""

    rows: DataFrame
    ownership_names: DataFrame

    @classmethod
    def from_csv(
        cls, spark: SparkSession, path: str, ownership_names: DataFrame
    ) -> "MasterRegistry":
        """Read a master from a CSV file or a folder of part files, parsing it once and preserving row order."""
        rows = import_master(spark, path).where("bvd_id IS NOT NULL")
        with_sort_keys = rows.withColumnsRenamed(
            {"file_name": "firm_row_no", "row_pos": "control_row_no"}
        )
        return cls(materialize(with_sort_keys), ownership_names)

    def of(self, company_ids: CompanyIds) -> "MasterRegistry":
        return replace(self, rows=filter_companies(self.rows, company_ids))

    def companies(self) -> DataFrame:
        return self.rows.select("bvd_id").distinct()

    def first_names(self) -> DataFrame:
        names = self.rows.selectExpr(
            "bvd_id",
            "company_name",
            "company_international_name",
            "struct(firm_row_no, control_row_no) AS position",
        )
        return best_row(names, ["bvd_id"], "position", lowest=True).drop("position")

    def master_rows(self) -> DataFrame:
        return self.rows

    def master_sizes(self) -> DataFrame:
        return self.rows.groupBy("bvd_id").agg(expr("count(*) AS context_rows"))


AnyRegistry = Registry | MasterRegistry
