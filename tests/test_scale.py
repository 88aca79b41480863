"""Tests that query plans and partitioning scale to a cluster."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, expr, spark_partition_id

from ownerline.learning.owner_country import impute_owner_country
from ownerline.operators.dictionary import build_name_dictionary, with_ids_by_name
from ownerline.operators.frames import conform_to_schema
from ownerline.operators.graph.paths import shortest_paths
from ownerline.operators.master import build_master, first_names
from ownerline.operators.network import compute_indirect_holdings
from ownerline.operators.panel import validate_answers
from ownerline.operators.similarity import find_similar_companies
from ownerline.operators.skew import with_running_totals, splittable_join, tiled_join
from ownerline.operators.validation import flag_control_links, flag_firm_years
from ownerline.plans import responders
from ownerline.plans.responses import import_responses
from ownerline.plans.workspace import Workspace
from ownerline.queries.catalog import QUERIES
from ownerline.schemas import (
    CONTROL_LINKS_SCHEMA,
    FIRM_YEARS_SCHEMA,
    OWNERSHIP_NAMES_SCHEMA,
)
from ownerline.sources.csv_files import read_csv, write_csv
from ownerline.sources.folders import read_folder, write_folder
from ownerline.sources.stata import read_stata, write_stata
from tests.support import (
    make_answer_response,
    make_answer_row,
    get_final_plan,
    frame,
    make_response_file,
    collect_tuples,
)


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate a cluster by disabling auto-broadcast and coalescing and lowering the skew threshold to 8 KB."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame a test writes as Parquet, including intermediate tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def _get_initial_plan(df) -> str:
    """Return the physical plan before adaptive execution, based only on size estimates."""
    return df._jdf.queryExecution().sparkPlan().toString()


def _create_skewed_df(spark, num_rows: int = 30_000):
    """Create a DataFrame in which a third of the rows share the key ``0``."""
    return spark.range(num_rows).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS text"
    )


def test_splittable_join_splits_skewed_key_against_own_aggregate(
    spark, as_on_a_cluster
):
    skewed_df = _create_skewed_df(spark)
    assert "skew=true" not in get_final_plan(
        skewed_df.join(skewed_df.groupBy("key").count(), "key")
    )
    assert "skew=true" in get_final_plan(
        splittable_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_build_master_splits_skewed_key_on_either_side(
    spark, as_on_a_cluster, hot_side
):
    columns = [
        "id AS row_no",
        "1995 AS year",
        "1995 AS year_of_control",
        "text AS companyname",
        "text AS orbis_controlling_name",
    ]
    input_dfs = [
        conform_to_schema(
            _create_skewed_df(spark).selectExpr(
                f"{'key' if side == hot_side else 'id'} AS bvd_id_number", *columns
            ),
            schema,
        )
        for side, schema in enumerate([FIRM_YEARS_SCHEMA, CONTROL_LINKS_SCHEMA])
    ]
    assert "skew=true" in get_final_plan(build_master(*input_dfs))


def test_disabling_null_matching_prevents_join_fan_out(spark):
    firms_df = frame(spark, "firm_years", [{}] * 2)
    links_df = frame(spark, "control_links", [{"orbis_controlling_name": "P"}] * 3)
    assert [
        build_master(firms_df, links_df, match_nulls).count()
        for match_nulls in (True, False)
    ] == [6, 2]


def test_null_key_fan_out_is_distributed_across_partitions(spark, as_on_a_cluster):
    firms_df = conform_to_schema(spark.range(4000).toDF("row_no"), FIRM_YEARS_SCHEMA)
    links_df = conform_to_schema(
        spark.range(2000).selectExpr("id AS row_no", "'P' AS orbis_controlling_name"),
        CONTROL_LINKS_SCHEMA,
    )
    partition_ids_df = build_master(firms_df, links_df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 8_000_000 and max(partition_sizes) < 3_000_000


def test_shortest_paths_uses_tiled_join_for_hub_with_in_and_out_edges(
    spark, as_on_a_cluster
):
    edges_df = spark.range(1, 3011).selectExpr(
        "0 AS layer", "if(id > 10, id, 0) AS src", "if(id > 10, 0, id) AS dst"
    )
    paths_df = shortest_paths(edges_df)
    assert (
        "left_slice" in get_final_plan(paths_df)
        and paths_df.count() == 3010 + 3000 * 10
    )


def test_indirect_holdings_handles_long_chain_without_enumerating_pairs(spark):
    chain_length = 20_000
    columns = [
        "id AS bvd_id_number",
        "id + 1 AS controlling_bvd_id",
        "1995 AS year_of_control",
    ]
    holdings_df = compute_indirect_holdings(
        conform_to_schema(
            spark.range(chain_length).selectExpr(*columns), CONTROL_LINKS_SCHEMA
        )
    )
    actual = collect_tuples(
        holdings_df, "all_companies", "owner_id", "direct_companies", "max_level"
    )
    assert actual == [
        (count, str(count), 1, count) for count in range(1, chain_length + 1)
    ]


def test_dictionary_lookup_splits_skewed_owner_name(spark, as_on_a_cluster):
    names_df = _create_skewed_df(spark).selectExpr(
        "id AS row_no", "key AS companyname", "text AS bvd_id_number"
    )
    resolved_df = with_ids_by_name(
        _create_skewed_df(spark),
        ["text"],
        array("key"),
        build_name_dictionary(conform_to_schema(names_df, OWNERSHIP_NAMES_SCHEMA)),
    )
    assert "skew=true" in get_final_plan(resolved_df)


def test_tiled_join_distributes_skewed_key_and_preserves_all_pairs(
    spark, as_on_a_cluster
):
    left_df = _create_skewed_df(spark, 900).select("key", "id")
    pairs_df = tiled_join(
        left_df, left_df.toDF("key", "other"), ["key"], tile_rows=20
    ).withColumn("task", spark_partition_id())
    assert (
        pairs_df.count()
        == pairs_df.select("id", "other").distinct().count()
        == 300 * 300 + 600
    )
    assert (
        max(size for _, size in pairs_df.groupBy("task").count().collect())
        < 300 * 300 / 8
    )


def test_running_totals_are_exact_across_range_partitions(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr("nullif(id % 2, 0) AS part", "id").repartition(5)
    totals_df = with_running_totals(
        df, ["id"], {"place": "1", "total": "id"}, within=("part",)
    )
    expected = [(i, i // 2 + 1, sum(range(i % 2, i + 1, 2))) for i in range(3000)]
    assert collect_tuples(totals_df, "id", "place", "total") == expected


@pytest.mark.parametrize(
    "name",
    [
        "context_json",
        "explode_owners",
        "release_diff",
        "fuzzy_owner_match",
        "model_agreement",
    ],
)
def test_core_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, medium_tables, name
):
    plan = (
        QUERIES[name](spark, medium_tables.folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_pending_stages_does_not_read_file_content(spark, medium_tables):
    assert "content" not in get_final_plan(
        QUERIES["pending_stages"](spark, medium_tables.folder)
    )


def test_largest_groups_applies_partial_window_group_limit(spark, medium_tables):
    assert "row_number(), 20, Partial" in get_final_plan(
        QUERIES["largest_groups"](spark, medium_tables.folder)
    )


def test_names_and_trigrams_are_not_broadcast_based_on_file_size(spark, written):
    names = {"A": "Volshodo Shipping Ltd.", "B": "Volshodo Shippings"} | {
        str(n): str(7**n) for n in range(20, 70)
    }
    firms_df = frame(
        spark,
        "firm_years",
        [
            {"bvd_id_number": bvd_id, "companyname": name}
            for bvd_id, name in names.items()
        ],
    )
    pairs_df = find_similar_companies(firms_df)
    assert written and not any(
        "Broadcast" in _get_initial_plan(df) for df in [*written, pairs_df]
    )
    assert collect_tuples(pairs_df) == [("A", "B", 15 / 16)]


@pytest.mark.parametrize(
    ("write", "read"), [(write_stata, read_stata), (write_csv, read_csv)]
)
def test_file_rows_are_not_broadcast_based_on_listing_size(
    spark, tmp_path, write, read
):
    write(spark.range(50).selectExpr("int(id) AS place"), f"{tmp_path}/export")
    df = read(spark, f"{tmp_path}/export", {"place": "int"})
    joined_df = df.join(df.groupBy("place").count(), "place")
    assert "Broadcast" not in _get_initial_plan(joined_df)
    assert collect_tuples(joined_df) == [(place, 1) for place in range(50)]


def test_folder_contents_are_not_broadcast_based_on_listing_size(spark, tmp_path):
    files_df = read_folder(spark, str(tmp_path))
    assert "Broadcast" not in _get_initial_plan(
        files_df.join(files_df.groupBy("content").count(), "content")
    )


def test_validation_does_not_broadcast_row_level_data(spark):
    firms_df = conform_to_schema(
        spark.range(9).selectExpr("id AS row_no", "id AS bvd_id_number", "id AS year"),
        FIRM_YEARS_SCHEMA,
    )
    links_df = conform_to_schema(
        firms_df.withColumnRenamed("year", "year_of_control"), CONTROL_LINKS_SCHEMA
    )
    assert "Broadcast" not in _get_initial_plan(
        flag_firm_years(firms_df)
    ) + _get_initial_plan(flag_control_links(links_df, firms_df))


def test_country_imputation_parallelism_scales_with_names_and_countries(spark):
    columns = [
        "concat('Firm', id, ' Ltd') AS parent_company_name_orbis",
        "string(id % 199) AS parent_company_country",
    ]
    predictions_df = impute_owner_country(
        spark.range(8000).selectExpr("id AS row_no", *columns)
    )
    rows_per_task = Counter(
        row.task
        for row in predictions_df.withColumn("task", spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 8000 and max(rows_per_task.values()) * 199 < 300_000


def test_build_master_clusters_rows_by_company(spark):
    columns = [
        "id AS row_no",
        "id % 50 AS bvd_id_number",
        "nullif(id DIV 50, 0) AS year",
    ]
    df = spark.range(1000).selectExpr(*columns, "'P' AS orbis_controlling_name")
    links_df = conform_to_schema(
        df.where("row_no < 500").withColumnRenamed("year", "year_of_control"),
        CONTROL_LINKS_SCHEMA,
    )
    master_rows = build_master(
        conform_to_schema(df, FIRM_YEARS_SCHEMA), links_df
    ).collect()
    assert len(list(groupby(row.bvd_id for row in master_rows))) == 50
    assert sorted(row[:2] for row in master_rows) == [
        (i, i if i < 500 else None) for i in range(1000)
    ]


def test_build_master_combines_skewed_and_non_skewed_keys(spark):
    columns = ["id AS row_no", "if(id < 1200, NULL, id) AS bvd_id_number", "id AS year"]
    df = spark.range(1300).selectExpr(*columns, "'P' AS orbis_controlling_name")
    links_df = conform_to_schema(
        df.where("row_no % 2 = 0").withColumnRenamed("year", "year_of_control"),
        CONTROL_LINKS_SCHEMA,
    )
    master_rows = build_master(
        conform_to_schema(df, FIRM_YEARS_SCHEMA), links_df
    ).collect()
    assert sorted(row[:2] for row in master_rows) == [
        (i, None if i % 2 else i) for i in range(1300)
    ]


def test_running_totals_write_range_partitions_in_order(spark, written):
    with_running_totals(
        spark.range(300).selectExpr("id * 7 % 300 AS id"), ["id"], {"place": "1"}
    )
    assert [row.id for row in written[0].collect()] == list(range(300))


def test_answers_are_shuffled_once_before_decoding(spark, tmp_path, as_on_a_cluster):
    # Synthetic answers for one company in the registry and one unknown company.
    files = [
        make_response_file(
            bvd_id, "json", make_answer_response(make_answer_row(year=1995))
        )
        for bvd_id in "AB"
    ]
    workspace = Workspace(spark, str(tmp_path))
    import_responses(workspace, frame(spark, "response_files", files))
    names_df = first_names(
        frame(spark, "firm_years", [{"bvd_id_number": "A", "companyname": "Acme"}])
    )
    validated_df = validate_answers(workspace.current_responses("json"), names_df)
    assert (
        get_final_plan(validated_df).count("Exchange")
        == get_final_plan(names_df).count("Exchange") + 1
    )
    expected = [("A", "Acme", None), ("B", None, "unknown_company")]
    assert (
        collect_tuples(validated_df, "bvd_id", "company_name_orbis", "reason")
        == expected
    )


def test_replay_ranks_only_requested_attempts(spark, monkeypatch):
    # Synthetic call log with two attempts for each of 50 companies.
    call_log = [
        {"bvd_id": str(i % 50), "model": "gpt-5", "stage": "json"} for i in range(100)
    ]
    columns = [
        "string(id) AS bvd_id",
        "'gpt-5' AS model",
        "'json' AS stage",
        "'' AS prompt_hash",
    ]
    ranked_counts = []
    stored_dfs = []
    original_best_row = responders.best_row

    def best_row_spy(attempts_df, *args):
        ranked_counts.append(attempts_df.count())
        return original_best_row(attempts_df, *args)

    monkeypatch.setattr(responders, "best_row", best_row_spy)
    replay = responders.ReplayResponder(frame(spark, "model_calls", call_log))
    replay(spark.range(49, 51).selectExpr(*columns), stored_dfs.append)
    assert ranked_counts == [2]
    assert collect_tuples(stored_dfs[0], "bvd_id", "call_id", "error") == [
        ("49", 100, None),
        ("50", None, "no_reply"),
    ]


def test_write_folder_stages_files_outside_shared_output_folder(spark, tmp_path):
    chunks_df = spark.range(5).selectExpr(
        "string(id) AS file_name", "0 AS position", "'whole' AS text"
    )
    assert write_folder(chunks_df, str(tmp_path)) == 5
    assert sorted(entry.name for entry in tmp_path.iterdir()) == list("01234")
    # A null chunk makes the task fail partway through writing a file.
    with pytest.raises(PythonException):
        write_folder(
            chunks_df.withColumn("text", expr("string(NULL)")), str(tmp_path), "begun"
        )
    assert collect_tuples(
        read_folder(spark, str(tmp_path)), "file_name", "content"
    ) == [(name, "whole") for name in "01234"]
