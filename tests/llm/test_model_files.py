import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm.model_files import load_model, save_model
from tillhouse.llm.quality_classifier import fit_quality_network
from tillhouse.llm.secret_scan import fit_secret_scanner
from tillhouse.llm.toxicity import fit_toxicity_classifier


def test_save_load_round_trip_preserves_predictions(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, random_text(n) + " grubnix" * (n % 4 == 0)) for n in range(120)]
    )
    labels = spark.range(120).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")
    models = {
        "quality": fit_quality_network(docs, labels, steps=20),
        "toxicity": fit_toxicity_classifier(
            docs, labels.filter("label = 1"), prior=0.25
        ),
        "secrets": fit_secret_scanner(docs),
    }
    for name, model in models.items():
        save_model(spark, model, str(tmp_path / name))
    # The key below is a fake test credential.
    test_docs = make_documents_df(
        spark,
        [
            (1, "you grubnix"),
            (2, "the key is Zx81Qw7Lp0Vb3Nm6Ty92"),
            *EDGE_CASE_ROWS[:-1],
        ],
    )

    def predict(quality, toxicity, secrets):
        return test_docs.select(
            "doc_id", quality.score(), toxicity.score(), secrets.spans()
        )

    expected = collect_rows(predict(**models))
    assert expected[0][2] > 0.5 > expected[1][2]
    assert_rows_equal(
        predict(**{name: load_model(spark, str(tmp_path / name)) for name in models}),
        expected,
    )


def test_rejects_existing_path_and_non_model_file(spark, tmp_path):
    path = str(tmp_path / "other.npz")
    empty_df = make_documents_df(spark, [])
    np.savez(path, weights=np.zeros(3))
    with pytest.raises(FileExistsError):
        save_model(spark, fit_toxicity_classifier(empty_df, empty_df, prior=0), path)
    with pytest.raises(ValueError, match="no saved model"):
        load_model(spark, path)
