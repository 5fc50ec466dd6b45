from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    random_text,
    load_vocabulary,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import ROWS, labels
from tests.support import collect_sorted_rows
from tillhouse.errors import SettingsError
from tillhouse.llm.queries import WORD_VOCABULARY
from tillhouse.sources.tables import save

PASSAGE = "\n".join(random_text(1000 + line, 20) for line in range(3))
PLANTED = [
    (600, f"{random_text(600, 90)}\n{PASSAGE}"),
    (601, f"{PASSAGE}\n{random_text(601, 90)}"),
    (602, PASSAGE),
    (603, random_text(603, 200)),
    (604, random_text(603, 200) + " more"),
    (605, random_text(603, 200)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [(doc_id, text, f"site{doc_id % 3}") for doc_id, text in [*ROWS, *PLANTED]]
    save(documents(spark, rows), f"{corpus_dir}/documents.parquet")
    save(labels(spark), f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "save",
        lambda df, path: stage_outputs.append(save(df, path)) or stage_outputs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_outputs[:-1])
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_outputs[:-1]
    )

    non_toxic = [row for row in ROWS if row[0] % 5]
    assert filtered == non_toxic + PLANTED
    assert line_deduped == [
        *non_toxic,
        PLANTED[0],
        (601, random_text(601, 90)),
        *PLANTED[3:],
    ]
    assert stage_outputs[1].filter("n_chars <> length(text)").isEmpty()
    assert doc_deduped == line_deduped[:-2]
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    assert len(mixed) == pytest.approx(1.5 * len(doc_deduped), rel=0.05)
    _, tokenizer = load_vocabulary(WORD_VOCABULARY)
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (None, random_text(1, 50)),
        (1, None),
        (2, ""),
        (3, random_text(3, 50)),
        (3, random_text(3, 50)),
        (4, random_text(4, 40_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs, data_dir)
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
    doc_id_counts = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    if name == "source_mixing":
        assert doc_id_counts.keys() == {None, 3, 4}
    else:
        assert doc_id_counts == Counter(doc_id for doc_id, _ in rows)
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_interrupted_run_resumes_without_overwriting_output(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(max_doc_id):
        return lambda spark, docs, sf_dir: calls.append(max_doc_id) or docs.filter(
            f"doc_id <= {max_doc_id}"
        )

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'lost the connection') is null")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("nine", make_filter_stage(9)), ("two", failing_stage)],
    )
    with pytest.raises(Exception, match="lost the connection"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    completed_files = set(tmp_path.glob("nine/*/*"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("nine", make_filter_stage(9)), ("two", make_filter_stage(2))],
    )
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)), "doc_id"
    ) == [(1,), (2,)]
    assert calls == [9, 2] and set(tmp_path.glob("nine/*/*")) == completed_files
    assert [marker.parent.name for marker in tmp_path.glob("two/*/_SUCCESS")] == [
        "attempt-2"
    ]


def test_resume_fails_when_input_tables_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    save(labels(spark), f"{tmp_path}/labels.parquet")
    save(documents(spark, ROWS[:3]), f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    save(documents(spark, ROWS[:4]), f"{tmp_path}/documents.parquet")
    with pytest.raises(SettingsError, match="other tables"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
