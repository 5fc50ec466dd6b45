import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    containment,
    merged,
    downsample_sketch,
    resemblance,
    scaled_sketch,
    with_sketch,
)


def compare_sketches(
    spark, left_text: str, right_text: str, *metrics, **options
) -> tuple:
    texts_df = spark.createDataFrame(
        [(left_text, right_text)], "one string, other string"
    )
    sketches_df = texts_df.select(
        *(
            scaled_sketch(F.col(name), **options).alias(name)
            for name in texts_df.columns
        )
    )
    return tuple(
        sketches_df.select(
            *(metric(F.col("one"), F.col("other")) for metric in metrics)
        ).first()
    )


def test_containment_detects_short_text_inside_long_text(spark):
    excerpt = random_text(1, 400)
    containment_score, resemblance_score = compare_sketches(
        spark,
        excerpt,
        f"{random_text(2, 100_000)}\n{excerpt.upper()}",
        containment,
        resemblance,
    )
    assert containment_score == 1 and resemblance_score < 0.01


def test_estimates_approximate_true_containment_and_resemblance(spark):
    shared = random_text(1, 8000)
    estimates = compare_sketches(
        spark,
        f"{shared} {random_text(2, 8000)}",
        f"{shared} {random_text(3, 8000)}",
        containment,
        resemblance,
    )
    assert estimates == pytest.approx((1 / 2, 1 / 3), abs=0.04)


def test_merged_sketch_matches_sketch_of_concatenated_texts(spark):
    left_text = random_text(1, 300)
    right_text = random_text(2, 300)
    expected = compare_sketches(
        spark, f"{left_text} {right_text}", "", merged, shingle_words=1
    )
    assert (
        compare_sketches(spark, left_text, right_text, merged, shingle_words=1)
        == expected
    )


def test_sketch_keeps_exactly_hashes_below_threshold_and_round_trips(spark):
    text = F.col("text")
    round_tripped = fingerprints.from_fingerprint(
        fingerprints.to_fingerprint(scaled_sketch(text))
    )
    sketches = (
        scaled_sketch(text, scale=1),
        scaled_sketch(text),
        downsample_sketch(scaled_sketch(text, scale=2), 8),
    )
    all_hashes, *downsampled = (
        documents(spark, [(1, random_text(1, 900))])
        .select(*sketches, round_tripped)
        .first()
    )
    assert len(all_hashes) == 896
    assert downsampled == [[value for value in all_hashes if value < 2**60]] * 3


def test_empty_sketches(spark):
    assert compare_sketches(spark, "", None, containment, resemblance) == (None, 1)
    assert compare_sketches(
        spark, random_text(1, 200), "", containment, resemblance
    ) == (0, 0)


def test_edge_case_rows_without_python_udf(spark):
    rows = [
        (None, "two words"),
        (1, None),
        (2, " "),
        (3, "Two\twords"),
        (3, "Two\twords"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "sketch", F.lit(1)
    )
    result_df = with_sketch(docs, scale=1)
    assert result_df.columns == docs.columns and not uses_python_udf(result_df)
    short_sketch, *other_sketches = (
        sketch for _, sketch in collect_sorted_rows(result_df, "doc_id", "sketch")
    )
    assert len(short_sketch) == 1 and other_sketches == [
        [],
        [],
        short_sketch,
        short_sketch,
    ]
    assert with_sketch(documents(spark, [])).collect() == []
