import pytest

from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    training_sample,
)

# Mild insults used as synthetic toxic content.
INSULTS = ("numbskull", "blockhead", "dimwitted")
ROWS = [
    (
        n,
        f"{random_text(n, 60)} {INSULTS[n % 3] if n % 5 == 0 else ''}, {random_text(-n, 20)}",
    )
    for n in range(1, 500)
]
LABELS_SCHEMA = "doc_id long, toxic int"


def labels(spark, rows=ROWS[:400]):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    return spark.createDataFrame(
        [*label_rows, *label_rows[:9], (None, 1), (1, None), (2, 7), (10**6, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*ROWS, *ROWS[:9], (3, None), (None, "no id")])
    return fit_toxicity(
        with_conflicting_columns(docs), with_conflicting_columns(labels(spark))
    )


def test_classifies_held_out_documents_correctly(spark, model):
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, ROWS[400:]), model), "doc_id", "predicted"
    )
    assert actual == [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in ROWS[400:]]


def test_detects_unseen_misspellings_of_toxic_words(spark, model):
    unseen_words = ["numbskul", "BLOCKHEEAD!", "d1mwitted", "table"]
    rows = [
        (n, f"{random_text(900 + n, 40)} {word}") for n, word in enumerate(unseen_words)
    ]
    assert collect_sorted_rows(drop_toxic(documents(spark, rows), model), "doc_id") == [
        (3,)
    ]


def test_surrounding_symbols_do_not_change_score(spark, model):
    rows = [
        (n, f"{random_text(900, 40)} {word}")
        for n, word in enumerate(["numbskull", "**numbskull**", "#numbskull$$$"])
    ]
    (plain_score,), *obfuscated_scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "score"
    )
    assert (
        plain_score >= THRESHOLD
        and obfuscated_scores == [(pytest.approx(plain_score),)] * 2
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    non_toxic_text = random_text(1, 50_000)
    rows = [
        (None, "dimwitted"),
        (1, None),
        (2, ""),
        (3, "dimwitted"),
        (3, "dimwitted"),
        (4, non_toxic_text),
    ]
    rows += [(5, non_toxic_text + " numbskull" * 900), (6, "x" * 200_000)]
    actual = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    )
    doc_ids, scores, predicted = zip(*actual)
    assert doc_ids == (None, 1, 2, 3, 3, 4, 5, 6) and predicted == (
        1,
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    )
    assert (
        scores[0] == scores[3]
        and scores[1] == scores[2]
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(
    ("max_examples", "max_bytes", "most"), [(30, 10**7, 30), (8000, 5000, 12)]
)
def test_training_sample_respects_size_limits(spark, max_examples, max_bytes, most):
    sample = training_sample(
        documents(spark, ROWS), labels(spark), max_examples, max_bytes
    ).collect()
    assert most - 4 <= len(sample) <= most
    assert sum(len(row.text.encode()) for row in sample) <= max_bytes
    toxic_fraction = sum(row.weight * row.toxic for row in sample) / sum(
        row.weight for row in sample
    )
    assert toxic_fraction == pytest.approx(0.2, abs=0.01)


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = fit_toxicity(
        documents(spark, ROWS[::-1], partitions=7), labels(spark)
    )
    assert all(
        (values == vars(model)[name]).all()
        for name, values in vars(retrained_model).items()
    )


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    untrained_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert drop_toxic(documents(spark, ROWS[:5]), untrained_model).count() == 5
