import pytest

from tests.llm.corpus import documents
from tests.llm.test_toxicity import ROWS, labels
from tests.support import collect_sorted_rows
from tillhouse.errors import MissingDataError, SettingsError
from tillhouse.llm.language_model import fit_language_model, score_documents
from tillhouse.llm.models import (
    load_classifier,
    load_language_model,
    save_classifier,
    save_language_model,
)
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.session import scratch_space


def test_saved_classifier_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    docs = documents(spark, ROWS)
    path = str(tmp_path / "model")
    model = fit_toxicity(docs, labels(spark))
    save_classifier(spark, model, path)
    assert collect_sorted_rows(
        score_toxicity(docs, load_classifier(spark, path))
    ) == collect_sorted_rows(score_toxicity(docs, model))
    with pytest.raises(SettingsError, match="new folder"):
        save_classifier(spark, model, path)
    with pytest.raises(MissingDataError):
        load_language_model(spark, path)


def test_saved_language_model_loads_after_scratch_space_cleanup(spark, tmp_path):
    docs = documents(spark, ROWS[:60], partitions=1)
    path = str(tmp_path / "model")
    with scratch_space(spark):
        model = fit_language_model(docs.filter("doc_id <= 40"), phases=[1])
        expected = collect_sorted_rows(score_documents(docs, model))
        save_language_model(spark, model, path)
    assert collect_sorted_rows(
        score_documents(docs, load_language_model(spark, path))
    ) == list(map(pytest.approx, expected))
