"""An executor-side wrapper around ``tokenizers`` that caches encoded words."""

import os
import string
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.errors import SettingsError
from tillhouse.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    raw_bytes,
    to_binaries,
    to_lists,
)
from tillhouse.llm.word_memory import WordCache

_WORDS_PER_CALL = 256
# Lookup table for the second-to-last byte of every multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "It's  a\n\n test,\nreally: 12 34 !? Été\u00a0 x 'll \u0301y of the \n"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file for use with ``encoder_for``. Its size does not depend on the corpus."""
    with open(path, encoding="utf-8") as vocab_file:
        return spark.sparkContext.broadcast(vocab_file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str, specials_as_text: bool = False) -> "Encoder":
    """Return the worker's encoder for this vocabulary. Its word cache persists across tasks."""
    return Encoder(definition, specials_as_text)


class Encoder:
    """A caching encoder that matches ``tokenizers`` exactly, without special token insertion, truncation or padding.

    In common BPE vocabularies, no token spans a word and its trailing whitespace. Texts are split at those
    boundaries, and only uncached words are passed to the tokenizer. Other vocabularies fall back to whole texts.
    If the tokenizer is guaranteed to split a word from its trailing punctuation, the two are cached separately.

    If ``specials_as_text`` is true, no text can produce a special token id, even if it contains the token's string.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._memory = WordCache()
        self._marks = _boundary_punctuation(self._tokenizer)
        probe_words = _split_after_words(pa.array([_PROBE_TEXT]), self._marks)[
            0
        ].to_pylist()
        self._by_word = self.encode_one(_PROBE_TEXT) == list(
            chain(*map(self.encode_one, probe_words))
        )

    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets, treating null texts as empty."""
        if self._by_word:
            words, text_offsets = _split_after_words(texts, self._marks)
        else:
            words = texts.fill_null("")
            text_offsets = np.arange(len(texts) + 1)
        dict_encoded = words.dictionary_encode()
        packed = self._memory.packed_ids(dict_encoded.dictionary, self._packed_ids)
        data, byte_offsets = raw_bytes(packed.take(dict_encoded.indices))
        return data.view(np.int32), byte_offsets[text_offsets] // 4

    def _packed_ids(self, words: pa.Array) -> pa.BinaryArray:
        ids = [np.zeros(0, np.int32)]
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(False).tolist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoded.ids, np.int32))
        return to_binaries(np.concatenate(ids), lengths_to_offsets(counts))

    @cached_property
    def highest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.highest_id + 1)), pa.string()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens. Unknown ids are skipped and null lists are treated as empty."""
        ids, offsets = from_lists(id_lists)
        valid_indices = np.flatnonzero((ids >= 0) & (ids <= self.highest_id))
        ids, offsets = ids[valid_indices].astype(np.int32), np.searchsorted(
            valid_indices, offsets
        )
        if self._tokenizer.decoder is None and not self._spellings.null_count:
            return pc.binary_join(to_lists(self._spellings.take(ids), offsets), " ")
        sequences = (
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )


def _boundary_punctuation(tokenizer: Tokenizer) -> list[int]:
    """Return the punctuation bytes that always start a new pre-token when they follow a letter.

    The built-in byte-level regex splits before all of them, unless a normalizer or an added token takes precedence.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    ):
        return []
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.single_word for token in added_tokens):
        return []
    return [
        ord(char)
        for char in string.punctuation
        if not any(char in token.content for token in added_tokens)
    ]


def _split_after_words(
    texts: pa.Array, punctuation: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or line feed that follows a word, and before ``punctuation`` that follows an ASCII letter.

    Return the segments and each text's offset into them.
    """
    data, offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte[_WIDE_SPACE_BYTES[data[after_multibyte - 2]]]] = False
    if punctuation:
        is_letter = (data | 0x20) - np.uint8(0x61) < 26
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
        )
        is_boundary[after_letter] = np.isin(data[after_letter], punctuation)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return segments, np.searchsorted(starts, offsets)
