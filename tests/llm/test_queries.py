"""Tests for the built-in corpus queries against the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import split_words, sql_rows, load_vocabulary
from tests.support import collect_sorted_rows
from tillhouse.llm import queries, queries_sql


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple[int, str]]:
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "deduplicated_lines", "embedding_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, str(data_dir))
    assert collect_sorted_rows(result_df) == sql_rows(
        data_dir, getattr(queries_sql, name.upper())
    )


def test_bpe_digests_match_reference_tokenizer(spark, data_dir, texts):
    _, tokenizer = load_vocabulary(queries.WORD_VOCABULARY)
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_sorted_rows(queries.bpe_digests(spark, str(data_dir))) == expected


def test_token_store_digests_match_reference_tokenizer(spark, data_dir, texts):
    _, tokenizer = load_vocabulary(queries.BYTE_VOCABULARY)
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_store_digests(spark, str(data_dir)))
        == expected
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.7


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    scores = queries.language_model_scores(spark, str(data_dir)).toPandas()
    train_texts = [
        text for doc_id, text in texts if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    assert set(scores.train_tokens) == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    held_out = scores[scores.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25


def test_source_mix_meets_per_source_targets(spark, data_dir, texts):
    usage_df = queries.source_mix(spark, str(data_dir))
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in texts]
    assert (
        collect_sorted_rows(usage_df.where("taken <= 2 * size"), "doc_id", "size")
        == sizes
    )
    source_totals = (
        usage_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .toPandas()
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * sum(size for _, size in sizes)
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 256
