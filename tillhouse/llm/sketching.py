"""Compute shingle sets and fast similarity sketches for batches of texts.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). Two sketches
match in each coordinate with probability equal to the Jaccard similarity of their sets, and the
number of matches obeys the same Chernoff bounds as independent MinHash values. Unlike with MinHash,
a long text is hashed once rather than once per coordinate.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from tillhouse.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max
_RANK_BITS = 48


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts form a full shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[position : position + len(rolling_hashes)]

    n_shingles = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each set, as two uint64 values, for testing set equality."""
    return np.column_stack(
        [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
    )


def similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one sketch row of ``size`` coordinates per set.

    Each round hashes every shingle to a bin and a rank. A bin keeps the minimum rank from the first
    round that hit it, and a set is skipped once all its bins are filled. From round ``size`` onward,
    bins are assigned sequentially, so even a single-shingle set fills them all.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY, np.uint64)
    set_indices = parent_indices(np.diff(offsets))
    is_incomplete = np.diff(offsets) > 0
    for round_no, seed in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    ):
        if not len(shingles):
            break
        hashes = mix64(shingles + seed)
        bins = (
            (((hashes & 0xFFFFFF) * size) >> 24).view(np.int64)
            if round_no < size
            else round_no - size
        )
        ranks = (hashes >> (64 - _RANK_BITS)) | (round_no << _RANK_BITS)
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, ranks)
        is_incomplete[is_incomplete] = sketches[is_incomplete].max(axis=1) == _EMPTY
        is_active = is_incomplete[set_indices]
        shingles = shingles[is_active]
        set_indices = set_indices[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key for each band of consecutive coordinates."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinates in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)
