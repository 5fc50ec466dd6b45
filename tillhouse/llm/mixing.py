"""Mix sources to target weights by sampling fixed-length word blocks, using only built-in Spark functions.

1. Each source's documents are shuffled, concatenated and split into blocks.
2. Each source's target is converted to a block quota.
3. Every slot of an output shard samples a source in proportion to the quotas, giving multinomial counts per
   shard. Draws over quota are discarded and a final shard fills any shortfall, so the totals are exact.
4. A source's n-th slot gets block ``permutation(n mod blocks)``, with a new pseudorandom permutation for
   each pass, so blocks are sampled without replacement within a pass.
5. Slots are joined to blocks by index.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.documents import row_key
from tillhouse.llm.expressions import evaluate_once, index_range
from tillhouse.llm.grouping import (
    join_totals,
    with_salt,
    salt_bitmask,
    sum_before,
    with_offsets,
)
from tillhouse.llm.words import word_count, extract_words
from tillhouse.operators.frames import reset_partitioning
from tillhouse.session import shuffle_partitions
from tillhouse.sources.tables import set_aside

WeightFunction = Callable[[Column, Column], Column]

_BLOCK_KEYS = ["source_no", "block"]
_TICKETS_PER_BIN = 256
_SHUFFLE_ROUNDS = 24


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lambda _, rank: F.get(
        F.array(*map(F.lit, weights)), (rank % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda source, _: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


@dataclass(frozen=True)
class Mix:
    """A sampled mix: each document's offset within its source, and the block assigned to each shard slot."""

    layout: DataFrame
    slots: DataFrame
    block_words: int

    def _pieces(self) -> DataFrame:
        """Split each document into one segment per block it overlaps."""
        length = self.block_words
        blocks = f"explode(sequence(start div {length}, (start + size - 1) div {length})) as block"
        first = f"greatest(block * {length} - start, 0)"
        end = f"least((block + 1) * {length} - start, size)"
        doc_blocks = self.layout.filter("size > 0").selectExpr("*", blocks)
        return doc_blocks.selectExpr(
            "*", f"{first} as first_word", f"{end} - {first} as n_words"
        )

    def spans(self) -> DataFrame:
        """Return the word spans (``first_word``, ``n_words``) in each slot (``shard``, ``source_no``, ``draw``)."""
        return self.slots.join(self._pieces(), _BLOCK_KEYS)

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        return self._tallied().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _tallied(self) -> DataFrame:
        contains_midpoint = F.expr(
            "size div 2 between first_word and first_word + n_words - 1"
        )
        by_document = self.spans().groupBy("source_no", "start", "size")
        counts = by_document.agg(
            F.sum("n_words").alias("taken"),
            F.count_if(contains_midpoint).alias("copies"),
        )
        join_keys = ["source_no", "start", "size"]
        # Exclude empty documents from the join, since any number of them can share a start offset.
        with_counts = self.layout.filter("size > 0").join(counts, join_keys, "left")
        empty_docs = self.layout.filter("size = 0")
        return with_counts.unionByName(empty_docs, allowMissingColumns=True).fillna(
            0, ["taken", "copies"]
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as whole documents, emitting each row of ``docs`` once per slot containing its middle word.

        Duplicate rows each get the rounded mean of their counts.
        """
        copies = (
            self._tallied()
            .groupBy("row_key")
            .agg(F.round(F.avg("copies")).cast("int").alias("copies"))
        )
        rows = docs.select(F.struct("*").alias("row"), _document_key()).join(
            reset_partitioning(copies, ["row_key"]), "row_key"
        )
        return rows.select("row", F.explode(index_range(F.col("copies")))).select(
            "row.*"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per slot: ``shard``, ``source``, ``draw`` and the ``words`` of its assigned block."""
        segment = F.struct("source", *_BLOCK_KEYS, "start", "first_word", "n_words")
        doc_segments = (
            self._pieces()
            .groupBy("row_key", "start")
            .agg(F.collect_list(segment).alias("cuts"))
        )
        texts = docs.select(_document_key(), "text").distinct()

        def slice_words(words: Column) -> Column:
            return F.transform(
                "cuts",
                lambda seg: seg.withField(
                    "words", F.slice(words, seg["first_word"] + 1, seg["n_words"])
                ),
            )

        segments = doc_segments.join(reset_partitioning(texts, ["row_key"]), "row_key")
        segments = segments.select(
            F.inline(evaluate_once(extract_words(F.col("text")), slice_words))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("start", "words")))[
            "words"
        ]
        packed = segments.groupBy("source", *_BLOCK_KEYS).agg(
            F.flatten(ordered_words).alias("words")
        )
        return self.slots.join(packed, _BLOCK_KEYS).select(
            "shard", "source", "draw", "words"
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_passes: int = 1,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the word count of ``docs``, allocated across ``source`` values by weight.

    ``weight_fn`` maps a source's name and rank to a weight. Targets are capped at ``max_passes`` times the
    source size, and the excess is redistributed by weight. Each source ends up within two blocks of its
    target, and its last block may be partial. The same ``seed`` gives the same mix regardless of partitioning.

    - Null texts and texts with no words have size 0 and are never sampled. Long texts span multiple blocks.
    - A null source is treated as a separate source. Sources with a null or non-positive weight are not sampled.
    - Duplicate rows, and rows with a null or duplicate ``doc_id``, each count; ties are broken by content.
    - Other columns are ignored, and empty input returns an empty mix.
    """
    if total_share < 0 or min(max_passes, block_words, shard_blocks) < 1:
        raise SettingsError(
            "The total share cannot be negative, and passes, blocks and shards must be positive"
        )
    source = F.col("source").cast("string")
    # Wrap the source in a struct so that joins are null-safe and nulls sort last.
    source_key = F.struct(source.isNull().alias("missing"), source.alias("name")).alias(
        "origin"
    )
    doc_sizes = docs.select(
        _document_key(),
        source_key,
        word_count(F.col("text").cast("string")).alias("size"),
    )
    doc_sizes = with_salt(set_aside(doc_sizes, "sizes"), "row_key")

    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), salt_bitmask()
    )
    ranked = with_offsets(
        totals,
        [F.col("origin")],
        {"source_no": F.lit(1), "source_start": F.col("source_size")},
    )
    weight = F.greatest(
        weight_fn(F.col("origin.name"), F.col("source_no")).cast("double"), F.lit(0.0)
    )
    sources = _with_targets(
        set_aside(ranked.withColumn("weight", weight), "sources"),
        total_share,
        max_passes,
    )

    sort_keys = [F.col("origin"), F.xxhash64(F.lit(seed), "row_key"), F.col("row_key")]
    doc_offsets = join_totals(
        with_offsets(doc_sizes, sort_keys, {"offset": F.col("size")}),
        sources,
        ["origin"],
    )
    layout = doc_offsets.selectExpr(
        "row_key",
        "row_key.doc_id",
        "origin.name as source",
        "source_no",
        "source_size",
        "target",
        "offset - source_start as start",
        "size",
    )
    slots = _draw_slots(sources, block_words, shard_blocks, seed)
    return Mix(set_aside(layout, "layout"), slots, block_words)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_no), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_key() -> Column:
    return row_key("text", "source")


def _with_targets(sources: DataFrame, total_share: float, max_passes: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_passes)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= limit)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, limit))
        level = next_level


def _draw_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per slot: ``shard``, ``source_no``, the per-source ``draw`` index and the sampled ``block``."""
    spark = sources.sparkSession
    n_blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    quota = F.round(F.try_divide("target", "source_size") * n_blocks).cast("long")
    active_sources = sources.select(
        "source_no", n_blocks.alias("n_blocks"), quota.alias("quota")
    ).filter("quota > 0")
    quotas = set_aside(
        with_offsets(
            active_sources, [F.col("source_no")], {"first_ticket": F.col("quota")}
        ),
        "quotas",
    )
    total = quotas.agg(F.sum("quota")).first()[0] or 0

    final_shard = quotas.select(
        "*",
        F.lit(-(-total // shard_blocks)).alias("shard"),
        F.col("quota").alias("count"),
    )
    counts = _multinomial_counts(quotas, total, shard_blocks, seed).unionByName(
        final_shard
    )
    # Each window partition has one row per shard, not per block.
    draw_offsets = counts.withColumn(
        "drawn", sum_before("count", Window.partitionBy("source_no").orderBy("shard"))
    )
    draws = (
        draw_offsets.filter("drawn < quota")
        .repartition(shuffle_partitions(spark), "shard", "source_no")
        .selectExpr(
            "*", "explode(sequence(drawn, least(drawn + count, quota) - 1)) as draw"
        )
        .withColumn(
            "pass_key",
            F.xxhash64(F.lit(seed), "source_no", F.expr("draw div n_blocks")),
        )
    )
    block = permute_index(
        F.col("draw") % F.col("n_blocks"), F.col("n_blocks"), F.col("pass_key")
    )
    return set_aside(
        draws.select("shard", "source_no", "draw", block.alias("block")), "slots"
    )


def _multinomial_counts(
    quotas: DataFrame, total: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Count the slots that sampled each source, per shard. Each source owns a ticket range the size of its quota.

    Ticket ranges are split into small bins, turning the range join into an equi-join with no hot keys.
    """
    spark = quotas.sparkSession
    bin_size = _TICKETS_PER_BIN
    tickets = spark.range(total, numPartitions=shuffle_partitions(spark)).select(
        F.expr(f"id div {shard_blocks} as shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(total)).alias("ticket"),
    )
    first_bin = f"first_ticket div {bin_size}"
    last_bin = f"(first_ticket + quota - 1) div {bin_size}"
    bin_ranges = quotas.selectExpr(
        "*",
        f"explode(sequence({first_bin}, {last_bin}, {bin_size * bin_size})) as stretch",
    )
    bins = bin_ranges.repartition(shuffle_partitions(spark), "stretch").selectExpr(
        *quotas.columns,
        f"explode(sequence(stretch, least(stretch + {bin_size * bin_size - 1}, {last_bin}))) as cell",
    )
    candidates = tickets.selectExpr("*", f"ticket div {bin_size} as cell").join(
        bins, "cell"
    )
    return (
        candidates.filter("ticket - first_ticket between 0 and quota - 1")
        .groupBy(*quotas.columns, "shard")
        .count()
    )
