import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.descent import sigmoid
from tillhouse.llm.toxicity import fit_toxicity_classifier, compute_risk_gradients
from tillhouse.session import compute_aggregates


def test_risk_gradients_match_finite_differences_with_non_negative_correction():
    def clean_risk(toxic, unlabelled):
        return sigmoid(unlabelled).mean() - 0.3 * sigmoid(toxic).mean()

    def total_risk(toxic, unlabelled):
        return 0.3 * sigmoid(-toxic).mean() + clean_risk(toxic, unlabelled)

    toxic = np.array([1.0, 2.0])
    step = np.array([1e-6, 0])
    for unlabelled, objective in [
        (np.array([0.5, -1]), total_risk),
        (np.array([-4.0, -5]), lambda *args: -clean_risk(*args)),
    ]:
        toxic_grad, unlabelled_grad = compute_risk_gradients(toxic, unlabelled, 0.3)
        base_loss = objective(toxic, unlabelled)
        assert toxic_grad[0] == pytest.approx(
            (objective(toxic + step, unlabelled) - base_loss) / 1e-6, rel=1e-3
        )
        assert unlabelled_grad[0] == pytest.approx(
            (objective(toxic, unlabelled + step) - base_loss) / 1e-6, rel=1e-3
        )


def test_detects_unlabelled_toxic_texts_among_edge_cases(spark):
    # "Grumph" and its inflections are synthetic toxic terms used only in this test.
    rows = [
        (i, random_text(i) + (f" Grumph{random_text(-i, 1)}" if i % 5 == 0 else ""))
        for i in range(500)
    ]
    docs_df = make_documents_df(
        spark, rows + EDGE_CASE_ROWS + [(600, LONG_TEXT + " grumphish")]
    )
    positives_df = make_documents_df(
        spark, [(i, None) for i in [*range(0, 250, 5), 5, None, 777]]
    )
    scored_rows = docs_df.select(
        "doc_id", fit_toxicity_classifier(docs_df, positives_df, prior=0.2).score()
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count()
    assert {doc_id for doc_id, score in scored_rows if score >= 0.3} == {
        *range(0, 500, 5),
        600,
    }
    assert scores[9001] == scores[9002] == min(scores.values())


def test_scores_are_zero_without_positive_examples(spark):
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    empty_df = make_documents_df(spark, [])
    assert collect_rows(
        docs_df.select(fit_toxicity_classifier(docs_df, empty_df, 0.1).score())
    ) == [(0.0,), (0.0,)]
    assert (
        empty_df.select(
            fit_toxicity_classifier(empty_df, empty_df, 0.1).score()
        ).collect()
        == []
    )


def test_flags_no_documents_with_insufficient_training_data(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None), (3, "other text")])
    scores = collect_rows(
        docs_df.select(
            fit_toxicity_classifier(docs_df, docs_df.filter("doc_id = 1"), 0.1).score()
        )
    )
    assert len(set(scores)) == 1 and scores[0][0] < 0.3


def test_job_has_high_recall_and_low_false_positive_rate_on_holdout(spark, large_shop):
    labelled_df = jobs.toxicity_scores(spark, large_shop).join(
        read_corpus_table(spark, large_shop, "labels"), "doc_id"
    )
    rate_exprs = {
        "caught": "avg(IF(toxic = 1, predicted, NULL))",
        "wronged": "avg(IF(toxic = 0, predicted, NULL))",
    }
    metrics = compute_aggregates(labelled_df.filter("held_out"), **rate_exprs)
    assert metrics["caught"] > 0.8 and metrics["wronged"] < 0.02
