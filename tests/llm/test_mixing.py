from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_settings
from tillhouse.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    permute_index,
)

# In code point order, the sources get weights 3, 1, 2 and 3. Out of the 9,000-word budget,
# "B" is capped at 200, then the null source at 1,800.
SIZES = {"B": 100, "a": 2000, "é": 3000, None: 900}
TARGETS = {"B": 200, "a": 7000 / 3, "é": 14000 / 3, None: 1800}
SOURCES = [source for source, size in SIZES.items() for _ in range(size // 25)]
ROWS = [
    (doc_id, " ".join(f"{doc_id}:{pos}" for pos in range(25)), source)
    for doc_id, source in enumerate(SOURCES)
]


def draw_mix(docs, **options):
    return mix_sources(
        docs,
        cycling_weights(3, 1, 2),
        1.5,
        2,
        **{"block_words": 7, "shard_blocks": 20, **options},
    )


@pytest.fixture(scope="module")
def mix(spark):
    return draw_mix(documents(spark, ROWS))


def test_sources_reach_redistributed_targets(mix):
    usage_df = mix.usage()
    assert not uses_python_udf(usage_df)
    by_source = usage_df.groupBy("source", "source_size", "target")
    totals = by_source.agg(F.sum("taken"), F.min("taken"), F.max("taken")).collect()
    assert len(totals) == len(SIZES)
    for source, size, target, total_taken, min_taken, max_taken in totals:
        assert (size, target) == (SIZES[source], pytest.approx(TARGETS[source]))
        assert abs(total_taken - target) <= 14 and 25 <= min_taken <= max_taken <= 50


def test_block_contents_match_reported_usage(spark, mix):
    blocks = [row.words for row in mix.blocks(documents(spark, ROWS)).collect()]
    assert sum(len(words) != 7 for words in blocks) <= 2 * len(SIZES)
    word_counts = Counter(word for words in blocks for word in words)
    assert set(word_counts.values()) == {1, 2}
    words_per_document = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert sorted(words_per_document.items()) == collect_sorted_rows(
        mix.usage(), "doc_id", "taken"
    )
    block_positions = [
        [int(word.partition(":")[2]) for word in words] for words in blocks
    ]
    assert all(
        (pos + 1) % 25 == next_pos
        for positions in block_positions
        for pos, next_pos in zip(positions, positions[1:])
    )


def test_shards_have_multinomial_source_counts(mix):
    first_shards = (
        mix.slots.filter("shard < 50")
        .groupBy("shard")
        .agg(F.count_if(F.col("source_no") == 2))
        .collect()
    )
    counts = np.array([count for _, count in first_shards])
    share = TARGETS["é"] / 9000
    assert counts.mean() == pytest.approx(20 * share, abs=1)
    assert counts.var() == pytest.approx(20 * share * (1 - share), rel=0.5)


def test_mix_is_deterministic_across_partitionings(spark, mix):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(
            draw_mix(documents(spark, ROWS[::-1], partitions=5)).usage()
        ) == collect_sorted_rows(mix.usage())


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_permutations_are_bijective_and_differ_by_key(spark, size):
    permuted_df = spark.range(size).select(
        *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2))
    )
    perm_a, perm_b = zip(*permuted_df.collect())
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 3 or (
        perm_a != perm_b and abs(np.corrcoef(perm_a, range(size))[0, 1]) < 0.3
    )


def test_edge_case_rows_and_unweighted_sources(spark):
    rows = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, " ", "hollow"),
        (3, "a b c", "x"),
        (3, "a b c", "x"),
    ]
    rows += [(4, random_text(1, 40_000), "x"), (5, "left out", None)]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(
        docs, named_weights({"x": 1, "hollow": 5}), total_share=9, max_passes=2
    )
    expected = [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 6),
        (3, 3, 6),
        (4, 40_000, 80_000),
        (5, 2, 0),
    ]
    assert collect_sorted_rows(mix.usage(), "doc_id", "size", "taken") == expected
    assert mix.documents(docs).columns == docs.columns
    assert Counter(row.doc_id for row in mix.documents(docs).collect()) == {
        None: 2,
        3: 4,
        4: 2,
    }


def test_empty_table(spark):
    assert draw_mix(documents(spark, [])).usage().collect() == []
