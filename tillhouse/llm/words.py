"""Words: the runs of characters between ASCII white space, as column expressions and inside tasks."""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.ragged import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    mix64,
)

WORD = r"[^\x20\x09-\x0D]+"

_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_IS_SYMBOL = np.isin(np.arange(256), list(string.punctuation.encode()))


def extract_words(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null."""
    return F.size(extract_words(text)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, with A-Z lower-cased, as spans of its UTF-8 bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, also_between: bytes = b"") -> "Words":
        """Split texts, at the ASCII characters ``also_between`` too.

        The words of text ``i`` are numbers ``offsets[i]`` up to ``offsets[i + 1]``.
        """
        data, bounds = raw_bytes(pc.ascii_lower(texts))
        inside = (data != 32) & (data - np.uint8(9) > 4)
        for separator in also_between:
            inside &= data != separator
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside > joined[:-1])
        ends = np.flatnonzero(inside > joined[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, bounds))

    def take(self, chosen: np.ndarray) -> "Words":
        """The ``chosen`` words as one text that holds no other bytes."""
        lengths = self.lengths[chosen]
        data = self.data[concat_ranges(self.starts[chosen], lengths)]
        return Words(
            data, lengths_to_offsets(lengths)[:-1], lengths, np.array([0, len(chosen)])
        )

    def trimmed(self) -> "Words":
        """Without the ASCII symbols that a word begins or ends with. A word of symbols alone stays whole."""
        letters = np.flatnonzero(~_IS_SYMBOL[self.data])
        first = np.searchsorted(letters, self.starts)
        beyond = np.searchsorted(letters, self.starts + self.lengths)
        starts = self.starts.copy()
        lengths = self.lengths.copy()
        spelled = first < beyond
        starts[spelled] = letters[first[spelled]]
        lengths[spelled] = letters[beyond[spelled] - 1] + 1 - starts[spelled]
        return replace(self, starts=starts, lengths=lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        eights = eight_byte_view(self.data)
        hashes = mix64(
            leading_bytes(eights[self.starts], self.lengths)
        ) + self.lengths.view(np.uint64)

        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        skipped = 8 * concat_ranges(1, further)
        word = np.repeat(long, further)
        rest = leading_bytes(
            eights[self.starts[word] + skipped], self.lengths[word] - skipped
        )
        hashes[long] += list_sums(
            mix64(mix64(rest) + skipped.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(further),
        )
        return mix64(hashes)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that start there as a little-endian number."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def leading_bytes(eights: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Keep the first ``sizes`` bytes, at most eight, of each number."""
    return eights & _PREFIX_MASKS[np.minimum(sizes, 8)]
