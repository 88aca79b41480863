import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ownerline.llm import queries
from ownerline.llm.quality import (
    FourierFeatures,
    document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    quality_scores,
)
from ownerline.llm.text_statistics import STATISTICS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_filtered_rows,
    generate_prose,
    to_sorted_tuples,
)

HIGH_QUALITY_ROWS = [(100 + i, generate_prose(i, 20 + 30 * i)) for i in range(30)]
LOW_QUALITY_ROWS = [(200 + i, "BUY NOW!!! $$$ " * (5 + 20 * i)) for i in range(30)]


def _labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_model_is_accurate_on_held_out_documents(spark, medium_tables):
    scores = {
        row.doc_id: row
        for row in queries.document_quality(spark, medium_tables.folder).collect()
    }
    assert len(scores) == len(medium_tables["documents"])
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    training_labels = queries.read_training_labels(
        spark, medium_tables.folder
    ).collect()
    assert not any(scores[row.doc_id].held_out for row in training_labels)
    labelled = [
        (scores[label["doc_id"]], label["quality"]) for label in medium_tables["labels"]
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, label in labelled
                    if row.held_out and label == quality
                ]
            )
            > 0.9
        )
    assert (
        np.mean([(row.score - label) ** 2 for row, label in labelled if row.held_out])
        < 0.03
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.drawn(
        np.zeros(5), np.ones(5), 20_000, bandwidth=2.0, seed=1
    )(points)
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8),
        atol=0.04,
    )


@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 5)), min_size=1, max_size=12)
)
def test_calibration_matches_isotonic_regression(counts):
    totals, positives = np.array([(max(pair), min(pair)) for pair in counts]).T
    _, probabilities = fit_isotonic_curve(
        list(zip(range(len(totals)), totals, positives))[::-1]
    )

    def positive_rate(first: int, last: int) -> float:
        return positives[first : last + 1].sum() / totals[first : last + 1].sum()

    bins = range(len(totals))
    expected = [
        max(
            min(positive_rate(first, last) for last in bins[i:])
            for first in bins[: i + 1]
        )
        for i in bins
    ]
    assert np.allclose(probabilities, expected)


def test_distributed_ridge_fit_matches_direct_solution(spark, monkeypatch):
    monkeypatch.setattr("ownerline.llm.quality._ROWS_PER_TASK", 10)
    stats_df = document_statistics(
        documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    )
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    ]
    edge_case_labels = [(100, 1), (101, None), (102, 7), (None, 0), (999, 0)]
    model = fit_quality_model(
        stats_df,
        _labels(spark, labels + edge_case_labels),
        feature_count=32,
        penalty=0.1,
    )
    features = model.features(
        np.array([row.statistics for row in stats_df.orderBy("doc_id").collect()])
    )
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(32),
        features.T @ [label for _, label in labels],
    )
    assert np.allclose(model.weights, expected)

    unseen = [
        (1, generate_prose(99, 300)),
        (1, generate_prose(99, 300)),
        (None, generate_prose(98, 100)),
        (2, "BUY NOW!!! $$$ " * 77),
    ]
    assert collect_filtered_rows(
        drop_low_quality(documents(spark, unseen), model)
    ) == to_sorted_tuples(unseen[:3])
    scores = quality_scores(
        document_statistics(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1


def test_filter_uses_one_python_worker_per_task(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        document_statistics(docs), _labels(spark, []), feature_count=8
    )
    assert (
        drop_low_quality(docs, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("EvalPython")
        == 1
    )


def test_statistics_cover_full_text(spark):
    rows = [(1, None), (2, "abc " * 100_000 + "$$$ " * 100_000)]
    null_stats, long_stats = (
        row.statistics
        for row in document_statistics(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert null_stats == [0] * len(STATISTICS)
    assert (
        long_stats[STATISTICS.index("symbol_share")]
        == long_stats[STATISTICS.index("lower_case_share")]
        == 3 / 8
    )


def test_statistics_and_scores_match_reference_at_any_length(spark):
    rows = (
        HIGH_QUALITY_ROWS[:8]
        + LOW_QUALITY_ROWS[:8]
        + [(1, (generate_prose(1, 9000) + "\n") * 4), (2, (LONG_TEXT + "\n") * 4)]
    )
    stats_df = document_statistics(documents(spark, rows))
    stats_by_id = dict(stats_df.collect())
    for doc_id, text in rows:
        words, lines = text.split(), [
            line.strip() for line in text.splitlines() if line.strip()
        ]
        expected = {
            "log_characters": np.log1p(len(text)),
            "log_word_length": np.log1p(np.mean(list(map(len, words)))),
            "log_line_length": np.log1p(len(text) / len(lines)),
            "upper_case_share": np.mean(list(map(str.isupper, text))),
            "short_word_share": np.mean([len(word) <= 3 for word in words]),
            "commonest_word_share": (np.unique_counts(words).counts.max() - 1)
            / len(words),
            "repeated_word_share": 1 - len(set(words)) / len(words),
            "repeated_line_share": 1 - len(set(lines)) / len(lines),
            "finished_line_share": np.mean([line[-1] in ".?!" for line in lines]),
        }
        assert {
            name: stats_by_id[doc_id][STATISTICS.index(name)] for name in expected
        } == pytest.approx(expected)
    labels_df = _labels(spark, [(doc_id, int(doc_id < 200)) for doc_id, _ in rows])
    model = fit_quality_model(stats_df, labels_df, feature_count=16)
    for row in quality_scores(stats_df, model).collect():
        terms = zip(model.weights, model.features.frequencies.T, model.features.phases)
        centred = stats_by_id[row.doc_id] - model.features.centre
        raw_score = (
            sum(
                weight * np.cos(centred @ frequency + phase)
                for weight, frequency, phase in terms
            )
            / 8**0.5
        )
        assert row.score == pytest.approx(
            np.interp(raw_score, model.knots, model.chances), abs=1e-6
        )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(4, 1)], 1.0), ([(4, 0), (5, 0)], 0.0)]
)
def test_insufficient_labels_give_constant_score(spark, labels, score):
    stats_df = document_statistics(documents(spark, EDGE_CASE_ROWS))
    model = fit_quality_model(stats_df, _labels(spark, labels), feature_count=8)
    assert {row.score for row in quality_scores(stats_df, model).collect()} == {score}
    assert (
        quality_scores(document_statistics(documents(spark, [])), model).collect() == []
    )
