import random
import string
from itertools import product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, normalizers, pre_tokenizers

from tests.llm.corpus import (
    documents,
    random_text,
    load_vocabulary,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.bpe import (
    concatenate,
    decode_documents,
    encode_documents,
    split_recursively,
)
from tillhouse.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillhouse.llm.ragged import to_lists
from tillhouse.llm.tokenizer import Encoder

FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "'s",
        "'",
        "ll",
        "!",
        "1",
        "Σ",
        "İ",
        "é",
        "😀",
        "中",
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
    ),
    *(
        " ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x00",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
RUNS = st.builds(
    str.__mul__,
    st.sampled_from(FRAGMENTS),
    st.sampled_from([1, 1, 1, 1, 2, 3, 70, 301]),
)
TEXTS = st.lists(RUNS, max_size=30).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def loaded(request):
    path, tokenizer = load_vocabulary(request.param)
    return path, tokenizer, Encoder(Path(path).read_text())


def library_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_by_tree_merge(
    text: str, leaf_size: int, encode, encode_window=None
) -> list[int]:
    leaves = [
        (leaf, np.array(encode(leaf), np.int32))
        for leaf in split_recursively(text, leaf_size)
    ]
    return concatenate(leaves, encode_window or encode)[1].tolist()


def capture_tokenizer_inputs(encoder: Encoder, text: str) -> list[str]:
    with patch.object(encoder, "_tokenizer", wraps=encoder._tokenizer) as tokenizer_spy:
        encoder.encode(pa.array([text]))
    return [
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=4))
def test_cached_encoding_and_decoding_match_reference_tokenizer(loaded, texts):
    _, tokenizer, encoder = loaded
    ids = to_lists(*encoder.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library_ids(tokenizer, text) for text in texts]
    assert encoder.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(5, 400))
def test_tree_merge_matches_full_text_encoding(loaded, text, leaf_size):
    _, tokenizer, encoder = loaded
    assert encode_by_tree_merge(text, leaf_size, encoder.encode_one) == library_ids(
        tokenizer, text
    )


def test_tree_merge_reencodes_only_small_windows_in_text_without_spaces(loaded):
    _, tokenizer, encoder = loaded
    text = random_text(1, 20_000).replace(" ", "")
    windows = []
    ids = encode_by_tree_merge(
        text,
        8000,
        encoder.encode_one,
        lambda window: windows.append(window) or encoder.encode_one(window),
    )
    assert ids == library_ids(tokenizer, text)
    assert 0 < sum(map(len, windows)) < len(text) / 10


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    _, tokenizer = load_vocabulary(BYTE_VOCABULARY)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one\ntwo three", "", "four\nfive"]
    ids = to_lists(*Encoder(tokenizer.to_str()).encode(pa.array(texts)))
    assert ids.to_pylist() == [library_ids(tokenizer, text) for text in texts]


def test_cache_holds_half_a_million_words():
    encoder = Encoder(load_vocabulary(BYTE_VOCABULARY)[1].to_str())
    text = " ".join(map(str, range(500_000)))
    assert [len(capture_tokenizer_inputs(encoder, text)) for _ in range(2)] == [
        500_000,
        0,
    ]


def test_cached_word_is_reused_with_different_punctuation():
    encoder = Encoder(load_vocabulary(BYTE_VOCABULARY)[1].to_str())
    assert capture_tokenizer_inputs(encoder, " till, till. till shop. shop,") == [
        " till",
        ",",
        ".",
        " shop",
    ]


@pytest.mark.parametrize(
    "added, normalizer",
    [
        ([], None),
        (["e.g"], None),
        ([AddedToken("the", single_word=True)], None),
        ([], normalizers.Replace("e,", "o")),
    ],
)
def test_trailing_punctuation_matches_reference_tokenizer(added, normalizer):
    _, tokenizer = load_vocabulary(BYTE_VOCABULARY)
    tokenizer.add_tokens(added)
    tokenizer.normalizer = normalizer
    texts = list(
        map(
            "".join,
            product(
                [*FRAGMENTS, " the", "Z"],
                string.punctuation,
                [*FRAGMENTS, "", "s", "g"],
            ),
        )
    )
    ids = to_lists(*Encoder(tokenizer.to_str()).encode(pa.array(texts)))
    assert ids.to_pylist() == [library_ids(tokenizer, text) for text in texts]


def test_edge_case_rows_match_reference_tokenizer(spark, loaded):
    path, tokenizer, _ = loaded
    long_text = random_text(1, 30_000)
    mixed_text = "".join(random.Random(0).choices(FRAGMENTS, k=5000))
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, " " * 3000),
        (4, long_text),
        (4, long_text),
        (4, mixed_text),
        (5, "a" * 9001),
    ]
    rows += [(6, "Short one."), (6, "Short one.")]
    result_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)),
        path,
        leaf_size=1000,
        decode=True,
    )
    encoded = [(doc_id, library_ids(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert collect_sorted_rows(result_df) == [expected[0], *sorted(expected[1:])]
    assert encode_documents(documents(spark, []), path).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("select 1 as doc_id, string(x'61ff62') as text")
    encoded_df = encode_documents(
        docs, load_vocabulary(BYTE_VOCABULARY)[0], decode=True
    )
    assert collect_sorted_rows(encoded_df, "decoded") == [("a\ufffdb",)]


def test_byte_level_round_trip_and_invalid_ids(spark):
    path, _ = load_vocabulary(BYTE_VOCABULARY)
    rows = [(1, "".join(FRAGMENTS) * 20), (2, "")]
    assert (
        collect_sorted_rows(
            decode_documents(
                encode_documents(documents(spark, rows), path, leaf_size=100), path
            )
        )
        == rows
    )
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -1, 10**6, 0])], "doc_id long, ids array<long>"
    )
    assert collect_sorted_rows(decode_documents(invalid_ids_df, path)) == [
        (1, ""),
        (2, "!!"),
    ]
