import random
import string
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components, split_words
from tests.support import collect_sorted_rows, session_settings
from tillhouse.llm.components import connected_components
from tillhouse.llm.grouping import (
    salted_join,
    range_index,
    compute_range_bounds,
    find_duplicates,
    with_offsets,
)
from tillhouse.llm.words import Words

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉ \t\n\r\x0b\x00\x1c\xa0😀", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.offsets.tolist() == [0, *accumulate(map(len, expected))]
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé !#*", max_size=20), min_size=1, max_size=4))
def test_trimming_strips_only_leading_and_trailing_punctuation(texts):
    words = Words.of(pa.array(texts, pa.string()))
    trimmed = words.take(np.arange(len(words.starts))).trimmed()
    actual = [
        trimmed.data[start:][:length].tobytes().decode()
        for start, length in zip(trimmed.starts, trimmed.lengths)
    ]
    assert actual == [
        word.strip(string.punctuation) or word
        for text in texts
        for word in split_words(text)
    ]


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, spoke) for spoke in range(500, 560)),
        (-5, 700),
        (700, -5),
        (800, 800),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_find_duplicates_spreads_skewed_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        counts = (
            find_duplicates(skewed_df, ["key"], "id")
            .groupBy(F.spark_partition_id(), "first")
            .count()
            .collect()
        )
    assert {row.first for row in counts} == {0} and sum(
        row["count"] for row in counts
    ) == 2000
    assert max(row["count"] for row in counts) < 600


def test_salted_join_spreads_skewed_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    lookup_df = spark.range(3000).selectExpr("id as key", "-id as value")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        result_df = salted_join(skewed_df, lookup_df, ["key"], spread_by="id")
        assert collect_sorted_rows(result_df, "id", "value") == collect_sorted_rows(
            skewed_df.join(lookup_df, "key"), "id", "value"
        )
        assert (
            max(
                row["count"]
                for row in result_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 900
        )


def test_offsets_accumulate_across_partitions(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        offsets_df = with_offsets(
            spark.range(500).repartition(5), [F.col("id")], {"before": F.col("id")}
        )
        assert collect_sorted_rows(offsets_df) == [
            (row_id, sum(range(row_id))) for row_id in range(500)
        ]


def test_range_buckets_are_balanced_and_ordered(spark):
    df = spark.range(700).selectExpr("id * id - 50 as value")
    bounds = compute_range_bounds(df, F.col("value"), 7)
    buckets = [
        bucket
        for _, bucket in collect_sorted_rows(
            df.select("value", range_index(F.col("value"), bounds))
        )
    ]
    assert bounds[0] == -50 and buckets == sorted(buckets)
    assert all(90 <= buckets.count(bucket) <= 110 for bucket in range(7))
