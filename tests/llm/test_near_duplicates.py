import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    reference_components,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.sketching import shingle_sets, similarity_sketches


def shingles(text: str | None, size: int) -> set:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations(sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 0 < 80 * len(sets[a] | sets[b]) <= 100 * len(sets[a] & sets[b])
    ]
    component_ids = reference_components(sets, edges)
    return sorted(
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in sets.items()
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"typo{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("words", [1, 3, 40, 5000])
def test_sketch_has_no_empty_bins(words):
    sketch = similarity_sketches(
        *shingle_sets(pa.array([numbered_words(0, words)]), 1), 160
    )
    assert sketch.max() < np.iinfo(np.uint64).max


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    starts = [
        10 * size * trial + shift for trial in range(100) for shift in (0, size // 4)
    ]
    sketches = similarity_sketches(
        *shingle_sets(
            pa.array([numbered_words(start, start + size) for start in starts]), 1
        ),
        160,
    )
    match_rates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.6, abs=0.015)
    assert match_rates.std() < 1.2 * (0.6 * 0.4 / 160) ** 0.5


@pytest.mark.parametrize("block_shingles", [500_000, 3000])
def test_matches_brute_force_with_skewed_buckets(spark, block_shingles):
    base_text = random_text(1, 100)
    passage = random_text(2, 60)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(70)]
    texts += [f"{passage} {random_text(100 + seed, seed % 20)}" for seed in range(30)]
    texts += [numbered_words(5 * step, 5 * step + 60) for step in range(12)]
    texts += [random_text(3, 50)] * 40 + [
        random_text(200 + seed, 30) for seed in range(10)
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    result_df = near_duplicates(documents(spark, rows), block_shingles=block_shingles)
    assert collect_sorted_rows(result_df) == brute_force(rows, 5)


def test_edge_case_texts_and_similarity_at_threshold(spark):
    long_text = random_text(5, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 0, 300),
        "a " * 500,
    ]
    texts += [
        "a a a a",
        "a a a",
        numbered_words(0, 7),
        numbered_words(0, 8),
        numbered_words(50, 56),
        numbered_words(50, 57),
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        near_duplicates(
            with_conflicting_columns(documents(spark, rows)), shingle_words=4
        )
    )
    assert actual == brute_force(rows, 4)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [5, 10, 12, 15]


def test_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (1, "a b"), (2, "a b"), (2, "a b"), (2, "c d"), (3, "c d")]
    actual = collect_sorted_rows(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    )
    assert actual == [
        (None, None, True),
        (1, 1, True),
        *[(2, 1, False)] * 3,
        (3, 1, False),
    ]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
