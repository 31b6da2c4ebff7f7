import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.llm import jobs
from duebook.llm.boosting import GradientBoosting
from duebook.llm.grading import score_quality, train_quality_model
from duebook.llm.text_statistics import STATISTIC_NAMES, statistics
from tests.building import make_df, get_physical_plan, rows
from tests.llm.building import make_documents_df, generate_text, add_conflicting_columns

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def fit_exact_boosting(
    features: np.ndarray, labels: np.ndarray, estimator: GradientBoosting
) -> np.ndarray:
    """Return training-set probabilities from recursive trees that try every value of every feature as a split."""
    margins = np.full(
        len(labels), math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )

    def grow_tree(node_mask: np.ndarray, depth: int, probabilities: np.ndarray) -> None:
        def leaf_value(mask: np.ndarray) -> float:
            return (labels - probabilities)[mask].sum() / (
                (probabilities * (1 - probabilities))[mask].sum() + estimator.penalty
            )

        def gain(mask: np.ndarray) -> float:
            return leaf_value(mask) * (labels - probabilities)[mask].sum()

        splits = [
            node_mask & (column <= value)
            for column in features.T
            for value in np.unique(column)
        ]
        left_mask = max(splits, key=lambda mask: gain(mask) + gain(node_mask & ~mask))
        if (
            depth
            and gain(left_mask) + gain(node_mask & ~left_mask) > gain(node_mask) + 1e-9
        ):
            grow_tree(left_mask, depth - 1, probabilities)
            grow_tree(node_mask & ~left_mask, depth - 1, probabilities)
        else:
            margins[node_mask] += estimator.step * leaf_value(node_mask)

    for _ in range(estimator.trees):
        grow_tree(
            np.ones(len(labels), bool), estimator.depth, 1 / (1 + np.exp(-margins))
        )
    return 1 / (1 + np.exp(-margins))


def test_histogram_boosting_matches_exact_greedy_boosting():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (600, 3)).astype(float)
    labels = (
        (features[:, 0] > 3) ^ (features[:, 1] > 7) ^ (rng.random(600) < 0.2)
    ).astype(int)
    estimator = GradientBoosting(trees=8, depth=3)
    expected = fit_exact_boosting(features, labels, estimator)
    assert estimator.fit(features, labels).probabilities(features) == pytest.approx(
        expected
    )


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            statistics("The É #1!\n\nthe end\nthe end".encode()),
            strict=True,
        )
    )
    assert [
        stats[f"{kind}_share"] * 26 for kind in ("capital", "symbol", "digit", "space")
    ] == [2, 1, 1, 7]
    assert [
        stats[f"{kind}_word_share"] * 7 for kind in ("distinct", "top", "stop")
    ] == [4, 3, 3]
    assert (
        stats["lines"],
        stats["distinct_line_share"],
        stats["finished_line_share"],
    ) == (3, 2 / 3, 1 / 3)
    assert stats["distinct_pair_share"] == 5 / 6
    assert (
        statistics(b"") == [0] * len(STATISTIC_NAMES)
        and np.isfinite(statistics(b"\xff\0")).all()
    )


@pytest.fixture(scope="module")
def labelled(spark):
    # Synthetic texts; every third one is deliberately corrupted.
    texts = [
        (
            generate_text(n, 30 + n).upper().replace(" ", "!! ")
            if n % 3 == 0
            else generate_text(n, 30 + n)
        )
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(240)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
        (240, 0),
    ]
    return make_documents_df(spark, [*texts, None, texts[1]]), make_df(
        spark, LABELS_SCHEMA, labels
    )


def test_edge_case_rows_are_scored_only_on_their_full_text(spark, labelled):
    model = train_quality_model(add_conflicting_columns(labelled[0]), labelled[1])
    clean_text = generate_text(-1, 100_000)
    text_with_corrupt_tail = (
        f"{clean_text[:20_000]} {clean_text.upper().replace(' ', '!! ')}"
    )
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [None, "", clean_text, clean_text, text_with_corrupt_tail],
            ids=[None, 1, 2, 2, 3],
        )
    )
    scored_df = score_quality(docs, model)
    _, scores, predicted = zip(*rows(scored_df, "doc_id", "score", "predicted"))
    assert (
        0 <= scores[0] == scores[1] <= 1
        and scores[2] == scores[3]
        and predicted[2:] == (1, 1, 0)
    )
    assert scored_df.first().features == "mine"
    assert score_quality(docs.limit(0), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    docs, labels = labelled
    monkeypatch.setattr(GradientBoosting, "fit", lambda _, features, labels: features)
    baseline, repartitioned = (
        train_quality_model(df, labels, max_rows=50)
        for df in (docs, docs.union(docs).repartition(7))
    )
    assert (
        baseline.shape == (50, len(STATISTIC_NAMES))
        and (baseline == repartitioned).all()
    )


@pytest.mark.parametrize(
    ("size", "labels", "sign"),
    [(2, [], 0), (0, [(0, 1)], 0), (2, [(0, 0)], -1), (2, [(0, 1)], 1)],
)
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, size, labels, sign
):
    docs = make_documents_df(spark, ["some text", None])
    (first_score,), (second_score,) = rows(
        score_quality(
            docs,
            train_quality_model(
                docs.limit(size), make_df(spark, LABELS_SCHEMA, labels)
            ),
        ),
        "score",
    )
    assert first_score == second_score and np.sign(first_score - 0.5) == sign


def test_classifies_held_out_documents_accurately_without_shuffle(spark, data_dir):
    scored_df = jobs.quality_scores(spark, str(data_dir / "sf0.1"))
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("grade(") == 1
    )
    scores = scored_df.toPandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pandas()
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert all(
        (held_out.predicted[held_out.quality == label] == label).mean() > 0.97
        for label in (0, 1)
    )
