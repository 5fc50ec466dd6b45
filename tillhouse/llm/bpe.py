"""Distributed BPE encoding by tree concatenation, and BPE decoding.

Long texts are recursively split at the midpoint into short leaves, which are encoded in parallel across
the cluster. Adjacent parts are then merged bottom-up by re-encoding only a window around each boundary.
The window doubles until its token ids match those on both sides. A list of ids is a text's BPE encoding
if every adjacent pair is the encoding of its own text, so splicing at matching ids is exact.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.batches import (
    Columns,
    split_batches,
    map_groups,
    map_partitions,
    map_texts,
)
from tillhouse.llm.documents import select_encodable_texts
from tillhouse.llm.ragged import from_lists, parent_indices, concat_ranges, to_lists
from tillhouse.llm.tokenizer import encoder_for, broadcast_vocabulary

Encode = Callable[[str], Sequence[int]]
Encoded = tuple[str, np.ndarray]

_INITIAL_WINDOW_SIZE = 64
# One matching id verifies the BPE merges. Several also cover the context used by the normalizer and pre-tokenizer.
_MIN_MATCHING_IDS = 8


def encode_documents(
    docs: DataFrame, vocab_path: str, leaf_size: int = 32_768, decode: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and, if ``decode`` is set, the ``decoded`` text.

    ``vocab_path`` points to a ``tokenizers`` BPE file. The ids match the library's encoding of the
    full text without added special tokens, regardless of ``leaf_size`` (in characters).

    - Null or empty text produces no ids and decodes to an empty string. Long texts are not truncated.
    - Each input row produces one output row, even if ``doc_id`` is null or duplicated.
    - Other columns are ignored, and empty input produces no rows.
    """
    if leaf_size < 1:
        raise SettingsError("A leaf needs at least one character")
    vocab_bc = broadcast_vocabulary(docs.sparkSession, vocab_path)
    result_schema = "ids array<int>, decoded string" if decode else "ids array<int>"

    def encode(texts: pa.Array) -> pa.ListArray:
        return to_lists(*encoder_for(vocab_bc.value).encode(texts))

    def build_result(ids: pa.ListArray) -> Columns:
        return (
            {"ids": ids, "decoded": encoder_for(vocab_bc.value).decode(ids)}
            if decode
            else {"ids": ids}
        )

    def merge_leaves(leaves: pa.Table) -> Columns:
        leaves = leaves.sort_by("leaf")
        ids, offsets = from_lists(leaves["ids"].combine_chunks())
        parts = list(zip(leaves["text"].to_pylist(), np.split(ids, offsets[1:-1])))
        _, merged_ids = concatenate(parts, encoder_for(vocab_bc.value).encode_one)
        passthrough = {name: leaves[name][:1] for name in ("doc_id", "count")}
        return {
            **passthrough,
            **build_result(to_lists(merged_ids, np.array([0, len(merged_ids)]))),
        }

    texts = select_encodable_texts(docs)
    is_long = F.octet_length("text") > leaf_size
    short_docs = map_texts(
        texts.filter(~is_long), lambda chunk: build_result(encode(chunk)), result_schema
    )

    # The groupBy shuffles leaves across the cluster and lets duplicate rows be encoded only once.
    leaves = (
        _split_into_leaves(texts.filter(is_long), leaf_size)
        .groupBy("doc_id", "content", "leaf", "text")
        .count()
    )
    encoded = map_texts(
        leaves,
        lambda chunk: {"text": chunk, "ids": encode(chunk)},
        "text string, ids array<int>",
    )
    long_docs = map_groups(
        encoded,
        ["doc_id", "content"],
        merge_leaves,
        f"doc_id long, count long, {result_schema}",
    )
    return short_docs.union(
        long_docs.withColumn("count", F.explode(F.sequence(F.lit(1), "count"))).drop(
            "count"
        )
    )


def decode_documents(encoded_docs: DataFrame, vocab_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and the ``decoded`` text.

    A null list decodes to an empty string; null and unknown ids are skipped. Other columns are ignored.
    """
    vocab_bc = broadcast_vocabulary(encoded_docs.sparkSession, vocab_path)
    ids_df = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_texts(
        ids_df,
        lambda ids: {"decoded": encoder_for(vocab_bc.value).decode(ids)},
        "decoded string",
        "ids",
    )


def _split_into_leaves(texts: DataFrame, leaf_size: int) -> DataFrame:
    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches):
            splits = [
                split_recursively(text, leaf_size) for text in chunk["text"].to_pylist()
            ]
            counts = np.array([len(leaves) for leaves in splits])
            keys = {
                name: chunk[name].take(parent_indices(counts))
                for name in ("doc_id", "content")
            }
            yield {
                **keys,
                "leaf": concat_ranges(0, counts),
                "text": [leaf for leaves in splits for leaf in leaves],
            }

    keyed = texts.withColumn("content", F.xxhash64("text"))
    return map_partitions(
        keyed, split_texts, "doc_id long, content long, leaf long, text string"
    )


def split_recursively(text: str, leaf_size: int) -> list[str]:
    """Split text in half until each part has at most ``leaf_size`` characters or cannot be split further."""
    if len(text) <= leaf_size or (
        mid := _skip_combining_marks(text, len(text) // 2)
    ) == len(text):
        return [text]
    return split_recursively(text[:mid], leaf_size) + split_recursively(
        text[mid:], leaf_size
    )


def _skip_combining_marks(text: str, index: int) -> int:
    """Advance ``index`` past any combining marks, which normalization may reorder over any distance."""
    while index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += 1
    return index


def concatenate(parts: Sequence[Encoded], encode: Encode) -> Encoded:
    """Merge consecutive, independently encoded parts and return the combined text and token ids."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    (left, left_ids), (right, right_ids) = concatenate(
        parts[:mid], encode
    ), concatenate(parts[mid:], encode)
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        tail, head = left[-window_size:], right[:window_size]
        window_ids, tail_ids, head_ids = (
            np.array(encode(text), np.int32) for text in (tail + head, tail, head)
        )
        left_splice = (
            (0, 0)
            if tail == left
            else _find_splice_point(left_ids, tail_ids, window_ids)
        )
        right_splice = (
            (0, 0)
            if head == right
            else _find_splice_point(right_ids[::-1], head_ids[::-1], window_ids[::-1])
        )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            boundary_ids = window_ids[
                left_splice[1] : len(window_ids) - right_splice[1]
            ]
            return left + right, np.concatenate(
                [
                    left_ids[: left_splice[0]],
                    boundary_ids,
                    right_ids[len(right_ids) - right_splice[0] :],
                ]
            )
        window_size *= 2


def _find_splice_point(
    part_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many ``part_ids`` to keep and ``window_ids`` to skip, or None if too few ids match.

    ``overlap_ids`` encodes the text they share. It ends where the part ends and starts where the
    window starts, so an id that matches in both is at the same position in the text.
    """
    prefix_len = _common_prefix_length(overlap_ids, window_ids)
    suffix_len = _common_prefix_length(overlap_ids[::-1], part_ids[::-1])
    if prefix_len + suffix_len - len(overlap_ids) < _MIN_MATCHING_IDS:
        return None
    return len(part_ids) - len(overlap_ids) + prefix_len, prefix_len


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
