import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text, words
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.quality_classifier import (
    QualityNetwork,
    Weights,
    fit_quality_network,
    gradients,
    train,
)
from tillhouse.session import compute_aggregates


def junk_text(seed, count=60):
    """Generate synthetic, deliberately corrupted text for tests."""
    return " ".join(f"{word.upper()}$$$" for word in words(seed, count))


@pytest.fixture(scope="module")
def network():
    texts = pa.array([random_text(i) if i % 2 else junk_text(i) for i in range(100)])
    return train(texts, np.arange(100) % 2, steps=40)


def test_gradients_match_finite_differences():
    texts = pa.array([random_text(1, 50), junk_text(2, 30), "", "x"])
    labels = np.array([1, 0, 1, 0])
    weights = train(texts, labels, steps=3).weights

    def compute_loss(perturbed_weights):
        scores = QualityNetwork(perturbed_weights).probabilities(texts).to_numpy()
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, weight, gradient in zip(
        Weights._fields, weights, gradients(weights, texts, labels)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_delta = compute_loss(
            weights._replace(**{name: weight + step})
        ) - compute_loss(weights._replace(**{name: weight - step}))
        assert loss_delta == pytest.approx(
            2e-3 * np.linalg.norm(gradient), rel=0.05
        ), name


def test_end_of_long_text_affects_score(network):
    scores = network.probabilities(
        pa.array([random_text(1, 3000), random_text(1, 3000) + junk_text(1, 30000)])
    ).to_pylist()
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_scores_are_independent_of_batching(network):
    texts = [random_text(1, 7), None, junk_text(2, 500), "", random_text(3, 21)]
    unbatched_scores = [
        network.probabilities(pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]
    assert network.probabilities(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (i, random_text(i) if i % 2 else junk_text(i)) for i in range(60)
    ] + EDGE_CASE_ROWS
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (777, 1),
    ]
    docs = make_documents_df(spark, rows)
    model = fit_quality_network(
        docs, spark.createDataFrame(labels, "doc_id bigint, label int"), steps=40
    )
    scored_rows = docs.select("doc_id", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[i] > 0.5) == i % 2 for i in range(40, 60))
    assert scores[9001] == pytest.approx(scores[9002]) and scores[2**63 - 1] > 0.5


def test_empty_training_set_yields_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_network(empty_df, empty_df)
    assert empty_df.select(model.score()).collect() == []
    assert collect_rows(
        make_documents_df(spark, [(1, "text")]).select(model.score())
    ) == [(0.5,)]


def test_held_out_recall_and_false_positive_rate(spark, large_shop):
    predictions_df = jobs.quality_scores(spark, large_shop).join(
        read_corpus_table(spark, large_shop, "labels"), "doc_id"
    )
    metric_exprs = {
        "kept": "avg(IF(quality = 1, predicted, NULL))",
        "missed": "avg(IF(quality = 0, predicted, NULL))",
    }
    metrics = compute_aggregates(predictions_df.filter("held_out"), **metric_exprs)
    assert metrics["kept"] > 0.99 and metrics["missed"] < 0.08
