"""A fastText-style classifier that averages a text's subword embeddings and applies a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", with the
character n-grams of Bojanowski et al., "Enriching Word Vectors with Subword Information" (both 2017).
An unseen misspelling still shares most of its n-grams, and their embeddings, with the original word.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tillhouse.llm.optimizer import Adam
from tillhouse.llm.ragged import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.words import Words

_NGRAM_SIZES = range(3, 7)
_PUNCTUATION = b'.,;:?"()[]{}<>'
_SPACE = 0x20
_BUCKET_BITS = 19
_BUCKETS = 1 << _BUCKET_BITS
_LEARNING_RATES = {"embeddings": 0.4, "output": 0.1, "bias": 0.2}
# A subword's embedding is only trained if it is more frequent under label 1 by this many standard errors.
_NOISE_MARGIN = 1.5


@dataclass(frozen=True)
class SubwordBags:
    """A batch of texts as two sparse matrices: word weights per text, and subword hash buckets per word."""

    n_texts: int
    texts: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    buckets: np.ndarray
    bucket_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        """Build the bags, extracting subwords once per distinct word. Leading and trailing symbols are trimmed."""
        words = Words.of(texts, also_between=_PUNCTUATION)
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        representative_indices = np.empty(len(dict_encoded.dictionary), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        buckets, offsets = _subword_buckets(
            words.take(representative_indices).trimmed()
        )

        pairs, counts = np.unique(
            parent_indices(np.diff(words.offsets)) << 32 | codes, return_counts=True
        )
        text_ids = (pairs >> 32).astype(np.int32)
        word_ids = pairs.astype(np.int32)
        n_subwords = np.bincount(text_ids, counts * np.diff(offsets)[word_ids])
        return cls(
            len(texts),
            text_ids,
            word_ids,
            (counts / n_subwords[text_ids]).astype(np.float32),
            buckets,
            offsets,
        )

    def within(self, bucket_mask: np.ndarray) -> "SubwordBags":
        """Keep only the buckets in ``bucket_mask``. Means are unchanged as long as the dropped buckets' values are 0."""
        selected = np.flatnonzero(bucket_mask[self.buckets])
        offsets = np.searchsorted(selected, self.bucket_offsets)
        has_buckets = np.diff(offsets)[self.words] > 0
        pairs = {
            "texts": self.texts[has_buckets],
            "words": self.words[has_buckets],
            "shares": self.shares[has_buckets],
        }
        return replace(
            self, **pairs, buckets=self.buckets[selected], bucket_offsets=offsets
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each text's subwords, or 0 for a text with none."""
        word_sums = list_sums(values[self.buckets], self.bucket_offsets)
        return np.bincount(
            self.texts, word_sums[self.words] * self.shares, self.n_texts
        )

    def by_bucket(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by bucket, adding the value of each (text, word) pair to all of that word's buckets."""
        sizes = np.diff(self.bucket_offsets)
        return np.bincount(
            self.buckets,
            np.repeat(np.bincount(self.words, values, len(sizes)), sizes),
            _BUCKETS,
        )


def _subword_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash buckets and their offsets: one per space-padded n-gram, then one for the whole word."""
    padded_offsets = lengths_to_offsets(words.lengths + 2)
    padded = np.full(padded_offsets[-1], _SPACE, np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + 1, words.lengths)] = words.data[
        concat_ranges(words.starts, words.lengths)
    ]
    code_points = np.frombuffer(
        padded.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    left_pads, right_pads = np.flatnonzero(code_points == _SPACE).reshape(-1, 2).T
    lengths = right_pads - left_pads + 1
    remaining_chars = np.repeat(right_pads + 1, lengths) - np.arange(len(code_points))

    buckets = np.full((len(code_points), len(_NGRAM_SIZES)), -1, np.int32)
    buckets[right_pads, 0] = words.hashes() >> (64 - _BUCKET_BITS)
    rolling_hashes = code_points * GOLDEN_GAMMA
    for size in range(2, _NGRAM_SIZES.stop):
        rolling_hashes = (
            (rolling_hashes ^ (rolling_hashes >> 29))[:-1] + code_points[size - 1 :]
        ) * GOLDEN_GAMMA
        if size in _NGRAM_SIZES:
            ngrams = (rolling_hashes >> (64 - _BUCKET_BITS)).astype(np.int32)
            np.copyto(
                buckets[: len(ngrams), size - _NGRAM_SIZES.start],
                ngrams,
                where=remaining_chars[: len(ngrams)] >= size,
            )
    return buckets[buckets >= 0], lengths_to_offsets(
        1 + sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
    )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with one embedding per subword bucket and a softmax layer over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, dimensions: int, label_weights: Sequence[float] = (0, 0)
    ) -> "SubwordClassifier":
        """Initialize a classifier that predicts the class prior from ``label_weights`` for every text."""
        # Smooth with one pseudo-count so that label 1 is the minority class when there is no training data.
        prior = np.add(label_weights, [0.9, 0.1])
        output = (
            np.random.default_rng(0).normal(size=(2, dimensions)).astype(np.float32)
        )
        return cls(
            np.zeros((_BUCKETS, dimensions), np.float32),
            output,
            np.log(prior / prior.sum()),
        )

    def to_bytes(self) -> bytes:
        """Serialize the classifier as a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "SubwordClassifier":
        """Deserialize a classifier written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def folded(self) -> "FoldedClassifier":
        """Precompute each bucket's logit margin, which is valid because averaging commutes with the linear layer."""
        return FoldedClassifier(
            self.embeddings @ (self.output[1] - self.output[0]),
            self.bias[1] - self.bias[0],
        )


@dataclass(frozen=True)
class FoldedClassifier:
    """An inference model holding the contribution of each bucket, and of the bias, to the logit difference."""

    margins: np.ndarray
    offset: float

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the softmax probability of label 1 for each text."""
        return np.exp(-np.logaddexp(0, -(bags.means(self.margins) + self.offset)))


def fit_classifier(
    batches: list[SubwordBags],
    labels: np.ndarray,
    weights: np.ndarray,
    dimensions: int,
    epochs: int,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer on ``batches`` with a weighted cross-entropy loss."""
    model = SubwordClassifier.untrained(dimensions, np.bincount(labels, weights, 2))
    if len(np.unique(labels)) < 2:
        return model

    bounds = np.cumsum([bags.n_texts for bags in batches])[:-1]
    step_sizes = _bucket_step_sizes(batches, np.split(labels, bounds))
    trainable, batches = np.flatnonzero(step_sizes), [
        bags.within(step_sizes > 0) for bags in batches
    ]
    params = {
        "embeddings": model.embeddings[trainable],
        "output": model.output,
        "bias": model.bias,
    }
    optimizer = Adam(
        params,
        {
            **_LEARNING_RATES,
            "embeddings": _LEARNING_RATES["embeddings"] * step_sizes[trainable, None],
        },
        memory=0.9,
    )
    for epoch in range(epochs):
        predictor = model.folded()
        errors = (
            (
                np.concatenate([predictor.probabilities(bags) for bags in batches])
                - labels
            )
            * weights
            / weights.sum()
        )
        batch_grads = (
            bags.by_bucket(batch_errors[bags.texts] * bags.shares)
            for bags, batch_errors in zip(batches, np.split(errors, bounds))
        )
        margin_grad = sum(batch_grads)[trainable]
        signs = np.array([-1, 1])
        gradients = {
            "embeddings": np.outer(margin_grad, signs @ model.output),
            "output": np.outer(signs, margin_grad @ params["embeddings"]),
            "bias": signs * errors.sum(),
        }
        # Decay the learning rate over the second half of the epochs so that training does not end mid-oscillation.
        optimizer.step(gradients, scale=min(1, 2 * (1 - epoch / epochs)))
        model.embeddings[trainable] = params["embeddings"]
    return model


def _bucket_step_sizes(
    batches: list[SubwordBags], labels: list[np.ndarray]
) -> np.ndarray:
    """Return per-bucket step sizes that grow with the bucket's overrepresentation under label 1, beyond sampling noise.

    A few discriminative words can determine the label of a text with thousands. With uniform step sizes,
    the many rare subwords would overfit the training texts before those words are learned.
    """
    counts = [
        sum(
            bags.by_bucket(batch_labels[bags.texts] == label)
            for bags, batch_labels in zip(batches, labels)
        )
        for label in (0, 1)
    ]
    totals = np.array([label_counts.sum() + 1 for label_counts in counts])
    smoothed_neg, smoothed_pos = (
        label_counts + 2 * prior
        for label_counts, prior in zip(counts, totals / totals.sum())
    )
    log_ratio = np.log(smoothed_pos / totals[1]) - np.log(smoothed_neg / totals[0])
    std_error = np.sqrt(1 / (counts[0] + 1) + 1 / (counts[1] + 1))
    return np.maximum(log_ratio - _NOISE_MARGIN * std_error, 0) ** 3
