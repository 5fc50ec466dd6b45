"""Score documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per document. The most frequent words get dedicated
network symbols. Other words are hashed to shared symbols by prefix and trailing punctuation, and split the
symbol's probability in proportion to their counts. The model therefore covers the full vocabulary, which
stays in a distributed table, while the network and all broadcast data have a fixed size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm import gru
from tillhouse.llm.batches import Columns, split_batches, map_partitions
from tillhouse.llm.documents import select_texts
from tillhouse.llm.grouping import salted_join
from tillhouse.llm.optimizer import Adam
from tillhouse.llm.ragged import list_sums, lengths_to_offsets, mix64, to_lists
from tillhouse.llm.words import Words, eight_byte_view, leading_bytes
from tillhouse.sources.tables import set_aside

SMOOTHING = 0.5

_HASHED_SYMBOLS = 512
_DEDICATED_SYMBOLS = gru.SYMBOLS - _HASHED_SYMBOLS
_END_KEY = 0
_BUCKET_BITS = 20
_COUNT_BATCH_SIZE = 4_000_000
_MAX_BATCH_SEQUENCES = 256
_UPDATES_PER_BATCH = 200
_RATE, _UPDATES_AT_FULL_RATE = 0.01, 200
# Class of a word's last byte: 1 for sentence-ending punctuation, 2 for clause punctuation, 0 otherwise.
_ENDINGS = np.array(
    [1 * (byte in b".!?") + 2 * (byte in b",;:") for byte in range(256)], np.uint64
)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per token and the per-text offsets. The hash's low bits select the word's shared symbol."""
    words = Words.of(texts)
    prefixes = leading_bytes(
        eight_byte_view(words.data)[words.starts], np.minimum(words.lengths, 3)
    )
    shapes = mix64(
        prefixes << 2 | _ENDINGS[words.data[words.starts + words.lengths - 1]]
    )
    shape_mask = np.uint64(_HASHED_SYMBOLS - 1)
    keys = (words.hashes() & ~shape_mask | shapes & shape_mask).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_KEY), words.offsets + np.arange(
        len(words.offsets)
    )


def _hash_buckets(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> (64 - _BUCKET_BITS)).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Fixed-size hash table of the most frequent token per bucket, plus each symbol's smoothed count."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, shape_masses: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from at most one token per bucket and the total smoothed count of each word shape."""
        bucket_keys, bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
        bucket_keys[_hash_buckets(keys)], bucket_counts[_hash_buckets(keys)] = (
            keys,
            counts,
        )
        symbols = _hashed_symbols(bucket_keys)
        ranked = (
            1 + np.argsort(-bucket_counts[1:], kind="stable")[: _DEDICATED_SYMBOLS - 1]
        )
        dedicated = np.concatenate([[0], ranked[bucket_counts[ranked] > 0]])

        masses = np.concatenate(
            [np.zeros(_DEDICATED_SYMBOLS), shape_masses + SMOOTHING]
        )
        np.subtract.at(
            masses, symbols[dedicated[1:]], bucket_counts[dedicated[1:]] + SMOOTHING
        )
        masses[: len(dedicated)] = bucket_counts[dedicated] + SMOOTHING
        symbols[dedicated] = np.arange(len(dedicated))
        return cls(bucket_keys, bucket_counts, symbols, masses)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and a mask of the tokens found in the lexicon."""
        buckets = _hash_buckets(keys)
        in_lexicon = self.keys.take(buckets) == keys
        return (
            np.where(in_lexicon, self.symbols.take(buckets), _hashed_symbols(keys)),
            in_lexicon,
        )


def _hashed_symbols(keys: np.ndarray) -> np.ndarray:
    return (keys & (_HASHED_SYMBOLS - 1)).astype(np.int16) + _DEDICATED_SYMBOLS


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: training token counts (a ``key``, ``count`` table), the lexicon and the network weights."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast
    weights: gru.Weights


def fit_language_model(
    docs: DataFrame,
    embedding_size: int = 16,
    hidden_size: int = 24,
    window_steps: int = 16,
    phases: Sequence[int] = (1, 3, 12),
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network for one epoch.

    Documents are split into training phases in the proportions given by ``phases``. In each phase, every task
    trains a replica on its partition, with backpropagation truncated to ``window_steps``, and the replicas are
    averaged, weighted by token count. The weights, unlike the counts, therefore depend on the partitioning.
    Null text is treated as empty, duplicate rows each count, and empty input leaves the network untrained.
    """
    if min(embedding_size, hidden_size, window_steps, *phases) < 1:
        raise SettingsError(
            "The sizes of the network, its window and its phases must be positive"
        )
    texts = select_texts(docs)
    counts = set_aside(_token_counts(texts.select("text")), "token-counts")
    lexicon, n_tokens, n_distinct = _summarize_counts(counts)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    weights = gru.initial_weights(lexicon.masses, embedding_size, hidden_size, seed)
    fold = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(sum(phases)))
    bounds = lengths_to_offsets(phases).tolist()
    for start, end in zip(bounds, bounds[1:]):
        weights = _train_phase(
            texts.filter(fold.between(start, end - 1)).select("text"),
            lexicon_bc,
            weights,
            window_steps,
        )
    return LanguageModel(counts, n_tokens, n_distinct, lexicon_bc, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the full text, including its end token: ``score`` under the network,
    ``base_score`` under the smoothed unigram counts. Out-of-vocabulary words get a pseudocount of 0.5.

    - Null or empty text is scored as just the end token. Long text is scored in full, without resetting state.
    - Every input row produces an output row, even if ``doc_id`` is null or duplicated. Identical texts get the
      same score, up to single-precision rounding.
    - Other columns are ignored, and empty input returns no rows.
    """
    lexicon, weights = model.lexicon, model.weights

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _score_batch(batch, lexicon.value, weights)
            for batch in batches
            if len(batch)
        )

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_symbols double, rare array<long>"
    scored = map_partitions(select_texts(docs), score_partition, schema)
    scored = set_aside(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    # Salt the join: the lexicon covers frequent training words, but any other word may be a hot key when scoring.
    rare = salted_join(
        scored.select("row", F.explode("rare").alias("key")),
        model.counts,
        ["key"],
        spread_by="row",
    )
    gain = F.log10(F.col("count") / SMOOTHING + 1)
    corrections = rare.groupBy("row").agg(
        F.count("*").alias("n_seen"), F.sum(gain).alias("gain")
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _token_counts(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for chunk in split_batches(batches):
            buffer.append(token_keys(chunk["text"])[0])
            if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                yield count_keys(buffer)
                buffer = []
        if buffer:
            yield count_keys(buffer)

    def count_keys(keys: list[np.ndarray]) -> Columns:
        return dict(
            zip(("key", "count"), np.unique(np.concatenate(keys), return_counts=True))
        )

    return (
        map_partitions(texts, count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _summarize_counts(counts: DataFrame) -> tuple[Lexicon, int, int]:
    """Return the lexicon and the total and distinct token counts. Collects at most one row per bucket and per shape."""
    is_end = (F.col("key") == _END_KEY).alias("is_end")
    by_shape = counts.groupBy(
        is_end, F.col("key").bitwiseAND(_HASHED_SYMBOLS - 1).alias("shape")
    )
    shapes = by_shape.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("kinds")
    ).collect()
    masses = np.zeros(_HASHED_SYMBOLS)
    for row in shapes:
        if not row.is_end:
            masses[row.shape] = row.tokens + SMOOTHING * row.kinds

    by_bucket = counts.groupBy(F.shiftrightunsigned("key", 64 - _BUCKET_BITS))
    top_tokens = (
        by_bucket.agg(F.max(F.struct(is_end, "count", "key")).alias("top"))
        .select("top.key", "top.count")
        .toArrow()
    )
    lexicon = Lexicon.of(
        top_tokens["key"].to_numpy(), top_tokens["count"].to_numpy(), masses
    )
    return lexicon, sum(row.tokens for row in shapes), sum(row.kinds for row in shapes)


def _train_phase(
    texts: DataFrame,
    lexicon: Broadcast,
    initial_weights: gru.Weights,
    window_steps: int,
) -> gru.Weights:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        weights = {name: values.copy() for name, values in initial_weights.items()}
        optimizer = Adam(weights, dict.fromkeys(weights, _RATE), memory=0.99)
        n_tokens = 0
        updates = 0
        for batch in filter(len, batches):
            lookups = (
                lexicon.value.look_up(token_keys(chunk["text"])[0])
                for chunk in split_batches([batch])
            )
            symbols = np.concatenate([chunk_symbols for chunk_symbols, _ in lookups])
            n_sequences = min(
                1 + len(symbols) // (_UPDATES_PER_BATCH * window_steps),
                _MAX_BATCH_SEQUENCES,
            )
            for gradients in gru.stream_gradients(
                weights, symbols, n_sequences, window_steps
            ):
                updates += 1
                # Lower the learning rate for small batches, which are noisy, and late updates, which only fine-tune.
                scale = (n_sequences / _MAX_BATCH_SEQUENCES) ** 0.25 * min(
                    1, _UPDATES_AT_FULL_RATE / updates
                ) ** 0.5
                optimizer.step(gradients, scale)
            n_tokens += len(symbols)
        if n_tokens:
            yield {
                "n_tokens": [n_tokens],
                "weights": [
                    np.concatenate([values.ravel() for values in weights.values()])
                ],
            }

    replicas = map_partitions(
        texts, train_partition, "n_tokens long, weights array<float>"
    )
    by_position = replicas.select(
        "n_tokens", F.posexplode("weights").alias("place", "weight")
    ).groupBy("place")
    means = by_position.agg(
        F.expr("float(sum(double(weight) * n_tokens) / sum(n_tokens)) as weight")
    ).toArrow()
    if not len(means):
        return initial_weights
    split_points = np.cumsum([values.size for values in initial_weights.values()])[:-1]
    parts = np.split(means.sort_by("place")["weight"].to_numpy(), split_points)
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(initial_weights.items(), parts)
    }


def _score_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, weights: gru.Weights
) -> Columns:
    """Score a batch, treating tokens missing from the lexicon as unseen and returning their keys in ``rare``."""
    parts, all_symbols = [], []
    for chunk in split_batches([batch]):
        keys, offsets = token_keys(chunk["text"])
        symbols, in_lexicon = lexicon.look_up(keys)
        counts = lexicon.counts.take(_hash_buckets(keys)) * in_lexicon
        missing = np.flatnonzero(~in_lexicon)
        part = {
            "n_tokens": np.diff(offsets),
            "n_known": list_sums(np.sign(counts), offsets),
            "log_counts": list_sums(np.log10(counts + SMOOTHING), offsets),
            "log_masses": list_sums(np.log10(lexicon.masses.take(symbols)), offsets),
            "rare": to_lists(keys[missing], np.searchsorted(missing, offsets)),
        }
        parts.append(pa.record_batch(part))
        all_symbols.append(symbols)
    stats = pa.concat_batches(parts)
    ln_probs = gru.log_likelihoods(
        weights,
        np.concatenate(all_symbols),
        lengths_to_offsets(stats["n_tokens"].to_numpy()),
    )
    passthrough = {
        name: stats[name] for name in ("n_tokens", "n_known", "log_counts", "rare")
    }
    return {
        "doc_id": batch["doc_id"],
        "log_symbols": ln_probs / np.log(10) - stats["log_masses"].to_numpy(),
        **passthrough,
    }
