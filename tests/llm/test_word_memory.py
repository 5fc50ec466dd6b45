import random

import pyarrow as pa
import pytest

from tillhouse.llm import word_memory
from tillhouse.llm.word_memory import WordCache


def encode_cache_misses(cache: WordCache, words: list[str]) -> list[str]:
    """Encode ``words`` and return the cache misses. The fake token IDs are each word's bytes, twice."""
    misses = []

    def encode(new_words: pa.Array) -> pa.BinaryArray:
        misses.extend(new_words.to_pylist())
        return pa.array([2 * word.encode() for word in misses], pa.binary())

    packed = cache.packed_ids(pa.array(words, pa.large_string()), encode)
    assert packed.to_pylist() == [2 * word.encode() for word in words]
    return misses


def test_full_cache_admits_and_retains_newly_frequent_word():
    cache = WordCache(64)
    encode_cache_misses(cache, [f"early{number}" for number in range(200)])
    batches = [
        [*(f"{batch}-{number}" for number in range(10)), "late"] for batch in range(50)
    ]
    assert (
        sum(encode_cache_misses(cache, words).count("late") for words in batches) == 1
    )


def test_long_words_are_encoded_but_not_cached():
    cache = WordCache(64)
    words = ["", "é" * 40, "a" * 41, "b" * 5000]
    assert encode_cache_misses(cache, words) == words
    assert encode_cache_misses(cache, words) == words[2:]


@pytest.mark.parametrize("distinct_hashes", [1, 7, 2**31])
@pytest.mark.parametrize("capacity", [1, 50])
def test_token_ids_are_correct_after_hash_collisions_and_evictions(
    monkeypatch, capacity, distinct_hashes
):
    original_hashes = word_memory._hashes
    monkeypatch.setattr(
        word_memory, "_hashes", lambda words: original_hashes(words) % distinct_hashes
    )
    cache, rng = WordCache(capacity), random.Random(0)
    words = ["", "\x00", *(f"{number}{'é' * (number % 45)}" for number in range(300))]
    for batch_size in rng.choices([0, 1, 5, 30, 200], k=100):
        encode_cache_misses(cache, rng.sample(words, batch_size))
