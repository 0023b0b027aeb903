"""Save and load fitted models, so later crawls can be scored with the same model without new labels.

Each model is stored as a single NumPy archive of plain arrays. Nothing is pickled, so loading a file does not
execute code from it.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.quality_classifier import QualityNetwork, Weights
from tillhouse.llm.secret_scan import SecretScanner
from tillhouse.llm.toxicity import ToxicityClassifier, Vocabulary
from tillhouse.sources.files import FileSystem

Model = QualityNetwork | ToxicityClassifier | SecretScanner


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write `model` to a new file. Raises FileExistsError if `path` already exists."""
    match model:
        case QualityNetwork(weights=weights):
            model_type, arrays = "quality", weights._asdict()
        case ToxicityClassifier(vocabulary=vocabulary, weights=weights, bias=bias):
            model_type = "toxicity"
            arrays = {"codes": vocabulary.codes, "weights": weights, "bias": bias}
        case SecretScanner(model=crf):
            model_type = "secrets"
            arrays = {"weights": crf.weights, "transitions": crf.transitions}
        case _:
            raise TypeError(f"{type(model).__name__} is not a model that can be saved")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=model_type, **arrays)
    FileSystem(spark).create_bytes(path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written to `path` by `save_model`."""
    with np.load(
        io.BytesIO(FileSystem(spark).read_bytes(path)), allow_pickle=False
    ) as archive:
        arrays = dict(archive)
    match str(arrays.pop("kind", "")):
        case "quality":
            return QualityNetwork(Weights(**arrays))
        case "toxicity":
            return ToxicityClassifier(
                Vocabulary(arrays["codes"]), arrays["weights"], float(arrays["bias"])
            )
        case "secrets":
            return SecretScanner(LinearChainCRF(**arrays))
    raise ValueError(f"{path} holds no saved model")
