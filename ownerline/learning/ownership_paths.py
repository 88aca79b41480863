"""Cluster companies by their foreign ownership share over time."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ownerline.functions.cells import is_country
from ownerline.operators.skew import splittable_join
from ownerline.session import run_concurrently
from ownerline.settings import DEFAULT_STUDY, StudyConfig
from ownerline.sources.scratch import MaterializedTable, materialize


def build_foreign_share_paths(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute each study year's share of rows with a foreign ultimate owner, per model and company. Missing years are 0."""
    flagged_df = panel.withColumn(
        "is_foreign", (~is_country("guo_country", study.country)).cast("double")
    )
    share_exprs = ", ".join(
        f"coalesce(avg(if(year = {year}, is_foreign, NULL)), 0)" for year in study.years
    )
    return flagged_df.groupBy("model", "bvd_id").agg(
        expr(f"array({share_exprs}) AS path")
    )


def cluster_paths(
    paths: DataFrame, k: int = 6, n_init: int = 4, seed: int = 0
) -> DataFrame:
    """Add each path's k-means ``cluster`` and its squared ``distance`` from the centroid.

    Paths are deduplicated and weighted by count before fitting. The best of ``n_init`` random initializations is kept.
    """
    distinct_paths = MaterializedTable(
        paths.groupBy("path").agg(expr("double(count(*)) AS copies"))
    )
    points = distinct_paths.frame.withColumn("features", array_to_vector(col("path")))
    if distinct_paths.rows > 1:
        estimators = [
            KMeans(k=k, weightCol="copies", seed=seed + run) for run in range(n_init)
        ]
        models = run_concurrently(
            paths.sparkSession,
            *[partial(estimator.fit, points) for estimator in estimators],
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    else:
        assignments = points.withColumn("prediction", lit(0))
    assignments = materialize(
        assignments.selectExpr("path", "copies", "prediction AS cluster")
    )

    exploded_df = assignments.selectExpr(
        "cluster", "copies", "posexplode(path) AS (place, share)"
    )
    means = exploded_df.groupBy("cluster", "place").agg(
        expr("sum(share * copies) / sum(copies) AS mean")
    )
    centroids = means.groupBy("cluster").agg(
        expr("sort_array(collect_list(struct(place, mean))).mean AS centre")
    )
    distance_expr = "aggregate(zip_with(path, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term) AS distance"
    distances = splittable_join(assignments, centroids, ["cluster"]).selectExpr(
        "path", "cluster", distance_expr
    )
    return splittable_join(paths, distances, ["path"])


def cluster_ownership_paths(
    panel: DataFrame, k: int = 6, seed: int = 0, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return each company's foreign ownership path and its cluster. Paths from all models are clustered together."""
    return cluster_paths(
        materialize(build_foreign_share_paths(panel, study)), k, seed=seed
    )
