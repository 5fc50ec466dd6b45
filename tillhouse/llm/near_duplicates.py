"""Detect near-duplicate documents with similarity sketches, LSH banding and exact Jaccard verification.

No step enumerates all pairs in a bucket. Identical shingle sets are deduplicated first. Each bucket member is
then compared only with the bucket's representative (its first member), which resolves a near-duplicate cluster
in linear time. Buckets that still span multiple components are compared exactly, in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.batches import Columns, map_groups, map_partitions, map_texts
from tillhouse.llm.components import connected_components, with_components
from tillhouse.llm.documents import select_texts
from tillhouse.llm.grouping import join_totals, find_duplicates, with_salt, salt_bitmask
from tillhouse.llm.ragged import from_lists, list_sums, parent_indices, to_lists
from tillhouse.llm.sketching import (
    band_keys,
    set_digests,
    shingle_sets,
    similarity_sketches,
)
from tillhouse.operators.frames import semi_join, reset_partitioning
from tillhouse.sources.tables import set_aside

# Per-document overhead, in shingles, used when sizing blocks. This also bounds the number of documents per block.
_DOCUMENT_OVERHEAD = 200


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and only that
    document is ``kept``. A pair at the threshold shares no band with a probability of about
    ``(1 - threshold ** band_size) ** bands``: three in a million by default.

    - Null texts and texts with no words have no shingles or links. A text shorter than a shingle counts as one
      shingle. Long texts are not truncated, and the threshold is inclusive.
    - Rows that share a ``doc_id`` count as one document: each gets an output row with the same component.
    - A row with a null ``doc_id`` has no links and a null component, and is kept.
    - Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 0 < threshold <= 1
        or min(shingle_words, bands, band_size, block_shingles) < 1
    ):
        raise SettingsError(
            "The threshold must be above 0 and at most 1, and all sizes must be positive"
        )
    texts = select_texts(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    sketches = set_aside(
        _compute_sketches(texts, shingle_words, bands, band_size), "sketches"
    )

    eligible = sketches.filter("n_shingles > 0 and doc_id is not null")
    same_set = find_duplicates(
        eligible.select("doc_id", "set_id", "set_check"),
        ["set_id", "set_check"],
        "doc_id",
    )
    exact_duplicates = set_aside(same_set.filter("doc_id <> first"), "copies")
    deduplicated = eligible.join(exact_duplicates, ["doc_id", "set_id"], "left_anti")
    banded = deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
    members = set_aside(find_duplicates(banded, ["bucket"], "doc_id"), "buckets")
    sets = set_aside(
        _compute_shingle_sets(semi_join(texts, members, ["doc_id"]), shingle_words),
        "shingles",
    )

    candidates = members.filter("doc_id <> first")
    edges = exact_duplicates.select("doc_id", "first").union(
        _link_to_representatives(candidates, sets, min_similarity)
    )
    components = connected_components(edges)
    extra_edges = _link_within_buckets(
        candidates.drop("first"), components, sets, min_similarity, block_shingles
    )
    components = connected_components(components.union(extra_edges))

    result = with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, shingle_words, threshold)
        .filter("not kept")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(chunk, shingle_words)
        set_id, set_check = set_digests(shingles, offsets).view(np.int64).T
        keys = band_keys(
            similarity_sketches(shingles, offsets, bands * band_size), bands
        )
        buckets = to_lists(keys.ravel(), bands * np.arange(len(offsets)))
        return {
            "n_shingles": np.diff(offsets),
            "set_id": set_id,
            "set_check": set_check,
            "buckets": buckets,
        }

    return map_texts(
        texts,
        sketch_chunk,
        "n_shingles long, set_id long, set_check long, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(chunk, shingle_words)
        set_id = set_digests(shingles, offsets)[:, 0].view(np.int64)
        return {
            "set_id": set_id,
            "size": np.diff(offsets),
            "shingles": to_lists(shingles.view(np.int64), offsets),
        }

    return map_texts(
        texts.distinct(), shingle_chunk, "set_id long, size long, shingles array<long>"
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, least: Fraction
) -> np.ndarray:
    return (
        overlap * least.denominator >= (size + other_size - overlap) * least.numerator
    )


def _link_to_representatives(
    candidates: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the (document, bucket representative) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = from_lists(
                batch["shingles"]
            ), from_lists(batch["others"])
            set_pairs = zip(
                np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
            )
            overlap = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
            )
            is_similar = _meets_jaccard_threshold(
                overlap, np.diff(left_offsets), np.diff(right_offsets), least
            )
            yield {name: batch[name].filter(is_similar) for name in ("doc_id", "first")}

    pairs = with_salt(candidates.select("doc_id", "first").distinct(), "doc_id")
    representatives = pairs.groupBy("first").agg(salt_bitmask())
    representative_sets = representatives.join(
        sets.selectExpr("doc_id as first", "shingles as others"), "first"
    )
    pairs_with_sets = join_totals(
        pairs.join(sets.select("doc_id", "shingles"), "doc_id"),
        representative_sets,
        ["first"],
    )
    return map_partitions(pairs_with_sets, verify_pairs, "doc_id long, first long")


def _link_within_buckets(
    members: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    least: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that share a bucket.

    A bucket's largest component is its core, whose members need no comparison with each other. Core and non-core
    members are hashed into separate blocks, and each non-core block is paired once with every later block.
    """
    labeled = with_components(members, "doc_id", components)
    unresolved = set_aside(
        _filter_mixed_buckets(labeled, F.lit(1)).select(*labeled.columns), "unsettled"
    )
    matchable_sets = _prune_unmatchable_sets(
        semi_join(sets, unresolved, ["doc_id"]), least
    )
    candidates = set_aside(
        unresolved.join(matchable_sets, "doc_id").distinct(), "hopeful"
    )
    mixed = _filter_mixed_buckets(candidates, F.col("size") + _DOCUMENT_OVERHEAD)

    n_noncore_blocks = F.ceil((F.col("load") - F.col("core_load")) / block_shingles)
    n_core_blocks = F.ceil(F.col("core_load") / block_shingles)
    in_core = F.col("component_id") == F.col("core")
    row_hash = F.xxhash64("doc_id", "bucket")
    block = F.when(
        in_core, n_noncore_blocks + F.pmod(row_hash, n_core_blocks)
    ).otherwise(F.pmod(row_hash, n_noncore_blocks))
    partners = F.sequence(
        F.lit(0),
        F.when(in_core, n_noncore_blocks).otherwise(n_noncore_blocks + n_core_blocks)
        - 1,
    )
    block_pairs = (
        mixed.select("*", block.alias("block"), F.explode(partners).alias("partner"))
        .filter("block <> partner")
        .selectExpr(
            *candidates.columns,
            "least(block, partner) as low",
            "greatest(block, partner) as high",
        )
        .join(sets.drop("size"), ["doc_id", "set_id"])
    )
    return map_groups(
        block_pairs,
        ["bucket", "low", "high"],
        partial(_merge_block, least=least),
        "one long, other long",
    )


def _filter_mixed_buckets(members: DataFrame, load: Column) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``load``, ``core`` and ``core_load``."""
    members = with_salt(reset_partitioning(members, ["doc_id"]), "doc_id")
    component_loads = members.groupBy("bucket", "component_id").agg(
        F.sum(load).alias("part"), salt_bitmask()
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.sum("part").alias("load"),
        F.max("part").alias("core_load"),
        F.max(F.struct("part", "component_id"))["component_id"].alias("core"),
        F.bit_or("salts").alias("salts"),
    )
    return join_totals(members, buckets.filter("load > core_load"), ["bucket"])


def _prune_unmatchable_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Drop sets with too many unshared shingles to meet the similarity threshold with any other set.

    This eliminates, in linear time, the oversized buckets caused by widely shared boilerplate.
    """
    by_shingle = sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.count("*").alias("holders"), F.max("set_id").alias("set_id")
    ).filter("holders = 1")
    with_counts = sets.drop("shingles").join(
        unshared.groupBy("set_id").count(), "set_id", "left"
    )
    n_shared = F.col("size") - F.coalesce("count", F.lit(0))
    return with_counts.filter(
        n_shared * least.denominator >= F.col("size") * least.numerator
    ).drop("count")


def _merge_block(block: pa.Table, least: Fraction) -> Columns:
    """Compare shingle sets across components exactly and return one edge per component merged into another."""
    shingles, offsets = from_lists(block["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    labels = block["component_id"].to_numpy()
    _, first_indices, codes = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    shingle_labels = labels[parent_indices(sizes)]
    mask = np.zeros(len(first_indices), bool)
    mask[codes[shingle_labels != shingle_labels[first_indices][codes]]] = True
    n_shared = list_sums(mask[codes].astype(np.int64), offsets)

    unique_labels, counts = np.unique(labels, return_counts=True)
    new_labels = labels.copy()
    for i in np.flatnonzero(
        _meets_jaccard_threshold(n_shared, sizes, n_shared, least)
        & (labels != unique_labels[counts.argmax()])
    ):
        mask[:] = False
        mask[codes[offsets[i] : offsets[i + 1]]] = True
        overlap = np.add.reduceat(mask[codes], offsets[:-1], dtype=np.int64)
        matched_labels = new_labels[
            _meets_jaccard_threshold(overlap, sizes, sizes[i], least)
        ]
        new_labels[np.isin(new_labels, matched_labels)] = matched_labels.min()
    src, dst = np.unique(
        np.stack([labels, new_labels])[:, labels != new_labels], axis=1
    )
    return {"one": src, "other": dst}
