"""Save and load fitted models so that one training run can be reused to score other corpora.

Each model is saved to a new folder. Its fixed-size arrays are written last and act as the commit marker.
"""

import io
from collections.abc import Mapping
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.errors import MissingDataError, SettingsError
from tillhouse.llm.language_model import LanguageModel, Lexicon
from tillhouse.llm.subwords import SubwordClassifier
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import save

_CLASSIFIER_FILE = "classifier.npz"
_NETWORK_FILE = "network.npz"


def save_classifier(spark: SparkSession, model: SubwordClassifier, path: str) -> None:
    """Write the result of ``fit_toxicity`` to ``path``, which must not exist."""
    _write_arrays(_new_folder(spark, path), _CLASSIFIER_FILE, vars(model))


def load_classifier(spark: SparkSession, path: str) -> SubwordClassifier:
    """Load a classifier written by ``save_classifier``."""
    return SubwordClassifier(**_read_arrays(Folder(spark, path), _CLASSIFIER_FILE))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the result of ``fit_language_model`` to ``path``, which must not exist. Counts are saved as a table."""
    folder = _new_folder(spark, path)
    save(model.counts, f"{folder.path}/counts")
    totals = np.array([model.n_tokens, model.n_distinct])
    _write_arrays(
        folder,
        _NETWORK_FILE,
        {"totals": totals, **vars(model.lexicon.value), **model.weights},
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``. The training run's intermediate tables are not required."""
    folder = Folder(spark, path)
    arrays = _read_arrays(folder, _NETWORK_FILE)
    n_tokens, n_distinct = arrays.pop("totals").tolist()
    lexicon = spark.sparkContext.broadcast(
        Lexicon(*(arrays.pop(field.name) for field in fields(Lexicon)))
    )
    return LanguageModel(
        spark.read.parquet(f"{folder.path}/counts"),
        n_tokens,
        n_distinct,
        lexicon,
        weights=arrays,
    )


def _new_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if folder.exists():
        raise SettingsError(f"A model needs a new folder, but {path} exists")
    return folder


def _write_arrays(folder: Folder, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    if not folder.create(name, archive.getvalue()):
        raise SettingsError(
            f"Another model has been saved at {folder.path} in the meantime"
        )


def _read_arrays(folder: Folder, name: str) -> dict[str, np.ndarray]:
    if not folder.exists(name):
        raise MissingDataError(f"No model of this kind has been saved at {folder.path}")
    return dict(np.load(io.BytesIO(folder.read(name))))
