"""A per-worker cache of encoded words, backed by fixed-size flat arrays with batched lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import raw_bytes
from tillhouse.llm.words import Words

_LONGEST_REMEMBERED = 40
# Bytes reserved for an average word and its token ids. Longer words reduce the effective capacity.
_WORD_BYTES, _ID_BYTES = 16, 24


class WordCache:
    """A cache of packed token ids for up to ``capacity`` words. When full, it evicts the least frequently used half.

    Hash matches are verified by comparing the words themselves, so a collision cannot return the wrong ids.
    """

    def __init__(self, capacity: int = 2**20):
        # Entry indices are 1-based; 0 marks an empty slot.
        self._slots = np.zeros(2 * capacity, np.int32)
        self._hashes = np.zeros(capacity + 1, np.uint64)
        self._uses = np.zeros(capacity + 1, np.int32)
        self._words = _ByteStringPool(capacity, _WORD_BYTES)
        self._ids = _ByteStringPool(capacity, _ID_BYTES)
        self._count = 0

    def packed_ids(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.BinaryArray]
    ) -> pa.LargeBinaryArray:
        """Return the packed token ids of each of the distinct ``words``, passing only cache misses to ``encode``."""
        hashes = _hashes(words)
        entries = self._slots[self._slots_of(hashes)]
        is_hit = (entries > 0) & pc.equal(
            self._words.take(entries), words.cast(pa.binary())
        ).to_numpy(False)
        self._uses[entries[is_hit]] += 1
        new_words = words.filter(~is_hit)
        new_ids = encode(new_words)
        packed = pa.concat_arrays([new_ids, self._ids.take(entries[is_hit])]).cast(
            pa.large_binary()
        )

        is_cacheable = pc.utf8_length(new_words).to_numpy() <= _LONGEST_REMEMBERED
        new_words = new_words.filter(is_cacheable)
        new_ids = new_ids.filter(is_cacheable)
        if self._room_for(new_words, new_ids) < len(new_words):
            self._forget_half()
        self._add(
            new_words,
            new_ids,
            hashes[~is_hit][is_cacheable],
            np.ones(len(new_words), np.int32),
        )
        return packed.take(
            np.where(
                is_hit,
                np.cumsum(is_hit) + np.count_nonzero(~is_hit),
                np.cumsum(~is_hit),
            )
            - 1
        )

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, or the next empty slot if the hash is absent."""
        slots = (hashes % len(self._slots)).astype(np.int64)
        pending = np.arange(len(hashes))
        while len(pending):
            entries = self._slots[slots[pending]]
            pending = pending[
                (entries > 0) & (self._hashes[entries] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _room_for(self, words: pa.Array, ids: pa.Array) -> int:
        return min(
            self._words.room_after(self._count, words),
            self._ids.room_after(self._count, ids),
        )

    def _add(
        self, words: pa.Array, ids: pa.Array, hashes: np.ndarray, use_counts: np.ndarray
    ) -> None:
        n_inserts = self._room_for(words, ids)
        entries = self._count + 1 + np.arange(n_inserts)
        self._words.put_after(self._count, words[:n_inserts])
        self._ids.put_after(self._count, ids[:n_inserts])
        self._hashes[entries], self._uses[entries] = (
            hashes[:n_inserts],
            use_counts[:n_inserts],
        )
        self._count += n_inserts
        # When entries collide on an empty slot, one is inserted and the others keep probing.
        while len(entries):
            slots = self._slots_of(self._hashes[entries])
            self._slots[slots] = entries
            entries = entries[self._hashes[self._slots[slots]] != self._hashes[entries]]

    def _forget_half(self) -> None:
        retained = (
            1
            + np.argsort(-self._uses[1 : self._count + 1], kind="stable")[
                : self._count // 2
            ]
        )
        self._slots[:], self._count = 0, 0
        # Halve the use counts so that words that were frequent only in earlier texts are eventually evicted.
        self._add(
            self._words.take(retained),
            self._ids.take(retained),
            self._hashes[retained],
            self._uses[retained] // 2,
        )


class _ByteStringPool:
    """Indexed byte strings stored contiguously in one buffer. Entry 0 is empty."""

    def __init__(self, capacity: int, bytes_per_entry: int):
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._data = np.zeros(capacity * bytes_per_entry, np.uint8)

    def take(self, entries: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.binary(), entries.max(initial=0) + 1, buffers
        ).take(entries)

    def room_after(self, entry: int, values: pa.Array) -> int:
        """Return how many of the leading ``values`` fit in the pool after ``entry``."""
        ends = self._offsets[entry + 1] + raw_bytes(values)[1][1:]
        return min(
            int(np.searchsorted(ends, len(self._data), "right")),
            len(self._offsets) - entry - 2,
        )

    def put_after(self, entry: int, values: pa.Array) -> None:
        (data, offsets), start = raw_bytes(values), self._offsets[entry + 1]
        self._data[start : start + len(data)] = data
        self._offsets[entry + 1 : entry + 1 + len(offsets)] = start + offsets


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(words)
    return Words(
        data, offsets[:-1], np.diff(offsets), np.array([0, len(words)])
    ).hashes()
