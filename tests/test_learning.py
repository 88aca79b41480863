from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ownerline.learning.control_change import predict_control_change
from ownerline.learning.name_match import learned_name_match
from ownerline.learning.owner_country import impute_owner_country
from ownerline.queries import learning as queries
from ownerline.sources.tables import read_table
from tests.support import assert_same_rows, frame, collect_dicts, collect_tuples

TABLES = ["awkward-1"]


def _drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {column: value for column, value in row.items() if column not in columns}
        for row in rows
    ]


def test_name_match_scores_every_review_using_only_names(spark, tables):
    reviews = {row["review_id"]: row for row in tables["name_reviews"]}
    scores = {}
    rows = collect_dicts(queries.learned_name_match(spark, tables.folder))
    assert sorted(row["review_id"] for row in rows) == sorted(reviews)
    for row in rows:
        review = reviews[row["review_id"]]
        assert (row["held_out"], row["same_company"]) == (
            row["review_id"] % 5 == 0,
            review["same_company"],
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert (
            scores.setdefault(
                (review["stated_name"] or "", review["registry_name"] or ""),
                row["score"],
            )
            == row["score"]
        )


def test_name_match_is_accurate_on_holdout_without_label_leakage(spark, large_tables):
    reviews_df = read_table(spark, large_tables.folder, "name_reviews")
    scored_df = learned_name_match(reviews_df)
    assert (
        scored_df.where("held_out")
        .agg(expr("avg(int(predicted = same_company))"))
        .first()[0]
        >= 0.9
    )
    flipped_df = reviews_df.withColumn(
        "same_company", expr("if(review_id % 5 = 0, 1 - same_company, same_company)")
    )
    assert collect_tuples(
        learned_name_match(flipped_df), "review_id", "score"
    ) == collect_tuples(scored_df, "review_id", "score")


def test_name_match_handles_single_class_labels(spark):
    reviews_df = frame(
        spark,
        "name_reviews",
        [{"stated_name": "A", "registry_name": "A", "same_company": 1}, {}],
    )
    assert collect_tuples(learned_name_match(reviews_df), "predicted") == [(1,), (1,)]


def test_imputes_country_from_training_labels_for_every_parent(spark, tables):
    mentions, expected = defaultdict(list), []
    for row in tables["panel_release"]:
        mentions[row["parent_company_name_orbis"]].append(row)
    for name in filter(None, mentions):
        country_counts = Counter(
            filter(None, (row["parent_company_country"] for row in mentions[name]))
        )
        stated_country = min(
            country_counts,
            key=lambda country: (-country_counts[country], country),
            default=None,
        )
        held_out = min(row["row_no"] for row in mentions[name]) % 5 == 0
        expected.append(
            {"name": name, "stated_country": stated_country, "held_out": held_out}
        )
    rows = collect_dicts(queries.impute_owner_country(spark, tables.folder))
    assert_same_rows(_drop_columns(rows, "predicted_country", "confidence"), expected)
    training_countries = {
        row["stated_country"] for row in expected if not row["held_out"]
    } - {None}
    assert all(
        row["predicted_country"] in training_countries and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_predicts_rarest_country_with_high_cardinality_labels(spark):
    labelled_names = [
        (f"Firm{i % 2} form{i // 2}", f"Land {i // 2}") for i in range(799)
    ]
    rows = [
        {
            "row_no": 5 * i + 1,
            "parent_company_name_orbis": name,
            "parent_company_country": country,
        }
        for i, (name, country) in enumerate(
            [*labelled_names, ("Unknown form399", None)]
        )
    ]
    predictions_df = impute_owner_country(frame(spark, "panel_release", rows)).where(
        "stated_country IS NULL"
    )
    assert collect_tuples(predictions_df, "predicted_country") == [("Land 399",)]


def test_country_imputation_beats_majority_baseline_without_label_leakage(
    spark, large_tables
):
    panel_df = read_table(spark, large_tables.folder, "panel_release")
    predictions_df = impute_owner_country(panel_df)
    rows = collect_dicts(predictions_df.where("stated_country IS NOT NULL"))
    majority_country = Counter(
        row["stated_country"] for row in rows if not row["held_out"]
    ).most_common(1)[0][0]
    holdout_rows = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["predicted_country"] == row["stated_country"] for row in holdout_rows]
    )
    assert (
        accuracy
        >= np.mean([row["stated_country"] == majority_country for row in holdout_rows])
        + 0.1
    )

    flagged_df = panel_df.join(
        predictions_df.selectExpr("name AS parent_company_name_orbis", "held_out"),
        "parent_company_name_orbis",
    )
    relabelled_df = flagged_df.withColumn(
        "parent_company_country",
        expr("if(held_out, 'Atlantis', parent_company_country)"),
    )
    columns = ("name", "predicted_country", "confidence")
    assert collect_tuples(
        impute_owner_country(relabelled_df), *columns
    ) == collect_tuples(predictions_df, *columns)


def test_changes_are_labelled_by_next_years_controllers(spark, tables):
    controllers = defaultdict(set)
    for row in tables["control_links"]:
        if (
            row["bvd_id_number"]
            and row["controlling_bvd_id"]
            and row["year_of_control"] is not None
        ):
            controllers[row["bvd_id_number"], row["year_of_control"]].add(
                row["controlling_bvd_id"]
            )
    expected = [
        {"bvd_id": bvd_id, "year": year, "controllers": len(owners)}
        | {
            "changed": (
                int(controllers[bvd_id, year + 1] != owners)
                if (bvd_id, year + 1) in controllers
                else None
            )
        }
        for (bvd_id, year), owners in controllers.items()
        if year > 1995
    ]
    input_dfs = (
        read_table(spark, tables.folder, name)
        for name in ("control_links", "firm_years")
    )
    rows = collect_dicts(predict_control_change(*input_dfs, last_training_year=1995))
    assert_same_rows(_drop_columns(rows, "risk"), expected)
    assert all(0 <= row["risk"] <= 1 for row in rows)


def test_control_change_risk_meets_auc_threshold_without_temporal_leakage(
    spark, large_tables
):
    predictions_df = queries.predict_control_change(spark, large_tables.folder)
    labelled = pd.DataFrame(collect_dicts(predictions_df.where("changed IS NOT NULL")))
    positives = labelled["changed"].sum()
    auc = (
        labelled["risk"].rank()[labelled["changed"] == 1].mean() - (positives + 1) / 2
    ) / (len(labelled) - positives)
    assert labelled["year"].min() == 2010 and auc >= 0.62

    links_df = read_table(spark, large_tables.folder, "control_links").where(
        "year_of_control <= 2011"
    )
    firms_df = read_table(spark, large_tables.folder, "firm_years").where(
        "year <= 2011"
    )
    point_in_time_df = predict_control_change(
        links_df.drop("end_year", "row_no"), firms_df.drop("row_no")
    )
    risks = [
        [row[2] for row in collect_tuples(df, "bvd_id", "year", "risk")]
        for df in (point_in_time_df, predictions_df.where("year <= 2011"))
    ]
    assert risks[0] == pytest.approx(risks[1], abs=1e-4)


def _group_paths_by_cluster(rows: list[dict]) -> dict[int, np.ndarray]:
    return {
        cluster: np.array([row["path"] for row in rows if row["cluster"] == cluster])
        for cluster in range(6)
    }


def test_ownership_paths_and_centroid_distances(spark, tables):
    foreign_flags = defaultdict(lambda: defaultdict(list))
    for row in tables["panel_release"]:
        country = row["guo_country"]
        foreign_flags[row["model"], row["bvd_id"]][row["year"]] += (
            [country.strip(" ").lower() != "india"] if country else []
        )
    rows = collect_dicts(queries.cluster_ownership_paths(spark, tables.folder))
    cluster_by_path = {}
    assert sorted((row["model"], row["bvd_id"]) for row in rows) == sorted(
        foreign_flags
    )
    paths_by_cluster = _group_paths_by_cluster(rows)
    for row in rows:
        flags_by_year = foreign_flags[row["model"], row["bvd_id"]]
        assert row["path"] == pytest.approx(
            [np.mean(flags_by_year[year] or [0]) for year in range(1995, 2016)]
        )
        assert row["distance"] == pytest.approx(
            ((row["path"] - paths_by_cluster[row["cluster"]].mean(axis=0)) ** 2).sum()
        )
        assert (
            cluster_by_path.setdefault(tuple(row["path"]), row["cluster"])
            == row["cluster"]
        )


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_clusters_explain_most_variance(spark, request, size):
    rows = collect_dicts(
        queries.cluster_ownership_paths(spark, request.getfixturevalue(size).folder)
    )
    paths = np.array([row["path"] for row in rows])
    assert (
        sum(row["distance"] for row in rows)
        <= 0.3 * ((paths - paths.mean(axis=0)) ** 2).sum()
    )
