"""Score documents for toxicity with a subword classifier trained on a bounded sample of labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, split_batches, map_groups
from tillhouse.llm.documents import select_texts
from tillhouse.llm.subwords import SubwordBags, SubwordClassifier, fit_classifier
from tillhouse.operators.frames import array_literal, union_all
from tillhouse.session import ship_package
from tillhouse.sources.tables import set_aside

THRESHOLD = 0.3


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 20_000_000,
    dimensions: int = 8,
    epochs: int = 50,
) -> SubwordClassifier:
    """Train a classifier on a ``training_sample`` capped at ``max_examples`` labelled texts and ``max_bytes``.

    Training runs in a single executor task, and only the fixed-size model is collected to the driver.
    Unless both labels are present, all texts get the same score, which is below the default threshold if none was toxic.
    """

    def fit_model(sample: pa.Table) -> Columns:
        # Sort for determinism, so that a retried task produces the same model.
        sample = sample.sort_by("doc_id").combine_chunks()
        bags = [
            SubwordBags.of(chunk["text"])
            for chunk in split_batches(sample.to_batches())
        ]
        model = fit_classifier(
            bags,
            sample["toxic"].to_numpy(),
            sample["weight"].to_numpy(),
            dimensions,
            epochs,
        )
        return {"model": [model.to_bytes()]}

    sample_df = training_sample(docs_df, labels_df, max_examples, max_bytes).withColumn(
        "sample", F.lit(0)
    )
    model_rows = map_groups(sample_df, ["sample"], fit_model, "model binary").collect()
    return (
        SubwordClassifier.from_bytes(model_rows[0].model)
        if model_rows
        else SubwordClassifier.untrained(dimensions)
    )


def training_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``text`` and ``weight`` for a stratified sample of documents labelled 0 or 1.

    The sample is pseudorandom and contains untruncated texts, up to ``max_examples`` rows and ``max_bytes`` in total.
    Each label gets half of both limits, and the row limit also bounds the broadcast and the windows. The weights
    restore the original class distribution.

    Null and other labels are ignored. Conflicting labels resolve to toxic, null texts are treated as empty, and
    duplicate ``doc_id`` rows are deduplicated by keeping the maximum text.
    """
    row_limit = max_examples // 2
    byte_limit = max_bytes // 2
    toxic = F.col("toxic").cast("int")
    valid_labels = labels_df.filter(toxic.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = set_aside(valid_labels.agg(F.max(toxic).alias("toxic")), "labels")
    label_counts = array_literal(
        valid_labels.agg(*(F.count_if(toxic == label) for label in (0, 1))).first(),
        "long",
    )

    hash_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    label_window = Window.partitionBy("toxic")
    sampled_labels_df = union_all(
        valid_labels.filter(toxic == label).orderBy(*hash_order).limit(row_limit)
        for label in (0, 1)
    )
    texts_df = (
        select_texts(docs_df)
        .fillna({"text": ""})
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    deduped_df = (
        texts_df.filter(F.octet_length("text") <= byte_limit)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        label_window.orderBy(*hash_order)
    )
    sample_df = (
        deduped_df.withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= byte_limit)
        .drop("filled")
    )
    return sample_df.withColumn(
        "weight", F.get(label_counts, toxic) / F.count("*").over(label_window)
    )


def score_toxicity(
    docs_df: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, and ``predicted`` (1 if ``score >= threshold``).

    - The score depends only on the text, which is not truncated. Null or wordless texts are scored by the bias alone.
    - Every input row produces an output row, even if its ``doc_id`` is null or duplicated.
    - Other columns are ignored, and an empty input produces no rows.
    """
    scored_df = select_texts(docs_df).select(
        "doc_id", _score(docs_df.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs_df`` to rows that score below ``threshold``, keeping all columns. Does not shuffle."""
    return docs_df.filter(_score(docs_df.sparkSession, model) < threshold)


def _score(spark: SparkSession, model: SubwordClassifier) -> Column:
    ship_package(spark)
    model_broadcast = spark.sparkContext.broadcast(model.folded())

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(
                model_broadcast.value.probabilities(SubwordBags.of(chunk["text"])),
                pa.float64(),
            )

    return toxicity(F.col("text").cast("string"))
