"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source gets a target word count proportional to its weight, capped at `max_repeats` times
   its size. Any excess is redistributed among the other sources.
2. Each source's candidate blocks are ranked by the quotients target / 1, target / 3, target / 5 and
   so on. The highest quotients are selected and fill shards sequentially. Each shard gets integer
   quotas proportional to the targets, so any prefix of the shards is also a representative mix.
3. Each source's documents are shuffled with a seed into a stream that repeats when exhausted. Its
   allocated blocks are sliced from this stream, so at most one document per source is truncated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    substr,
    try_divide,
    when,
    xxhash64,
)

from pulseloom.llm.corpus import (
    document_key,
    select_documents_by_key,
    split_words,
    store,
    no_broadcast,
    text_or_empty,
)
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.positions import with_position

# Split each stream into 2**12 hash buckets (lanes) so even the largest source spans many tasks.
_LANE_BITS = 12
_QUOTIENTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. Blocks shrink below `max_block_words` if needed to reach `min_blocks`."""

    max_repeats: int = 3
    max_block_words: int = 2048
    min_blocks: int = 65_536
    blocks_per_shard: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A data mix plan, containing offsets and sizes but no text.

    Attributes:
        streams: each input row's `size` and its `offset` in the stream of its source.
        blocks: the `shard` of every `block` allocated to a source.
    """

    streams: DataFrame
    blocks: DataFrame
    block_words: int
    max_repeats: int

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.blocks.groupBy("shard", _decode_source_key()).agg(
            count("*").alias("blocks")
        )

    def spans(self) -> DataFrame:
        """Return the document spans (`first_word`, `n_words`) per `shard` and `epoch`."""
        return (
            self._pieces()
            .groupBy("shard", "source_key", "offset", "doc_id", "epoch")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
            .select(
                "shard",
                _decode_source_key(),
                "doc_id",
                "epoch",
                "first_word",
                "n_words",
            )
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and words `taken` for each input row."""
        return self._usage().select(
            "key.doc_id", "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as many times as it is sampled.

        Texts are not truncated: a source's last document is included if at least half is sampled.
        """
        n_copies = floor(try_divide("taken", "size") + 0.5).cast("int")
        keys = self._usage().select(explode(array_repeat("key", n_copies)).alias("key"))
        return select_documents_by_key(docs, store(keys, "mixed-keys"), "source")

    def _usage(self) -> DataFrame:
        join_keys = ["source_key", "offset", "size"]
        sampled_counts = (
            self._pieces().groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
        )
        return join_lookup(self.streams, sampled_counts, join_keys, "left").fillna(
            0, ["taken"]
        )

    def _pieces(self) -> DataFrame:
        """Return every intersection of a document with an allocated block."""
        start = col("offset") + col("epoch") * col("source_size")
        end = start + col("size")
        block_ids = sequence(
            _int_div(start, self.block_words), _int_div(end - 1, self.block_words)
        )
        overlap_start = greatest(start, col("block") * self.block_words)
        overlap_end = least(end, (col("block") + 1) * self.block_words)
        return (
            self.streams.filter(col("size") > 0)
            .withColumn("epoch", explode(lit(list(range(self.max_repeats)))))
            .filter(start < col("target") + self.block_words)
            .withColumn("block", explode(block_ids))
            .join(no_broadcast(self.blocks), ["source_key", "block"])
            .withColumns(
                {
                    "doc_id": col("key.doc_id"),
                    "first_word": overlap_start - start,
                    "n_words": overlap_end - overlap_start,
                }
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Deterministically select the document spans that make up the mix.

    Null is a valid source. Ties between quotients are broken by ascending source name, nulls first.
    Duplicate rows and rows with a null ID are treated as separate documents. Null texts and texts
    without words are never sampled, and long texts span multiple blocks. Empty input produces an
    empty mix. Only `doc_id`, `text` and `source` are read.

    Args:
        weights: one `weight` per `source`. Sources without a positive weight are excluded.
        total_words: target size of the mix. Defaults to the word count of `docs`.
    """
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = docs.select(document_key("source"), _encode_source_key(), size)
    doc_sizes = store(
        doc_sizes.withColumn("draw", xxhash64(lit(settings.seed), "key")), "sizes"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = store(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.select(_encode_source_key(), "weight"), "source_key", "left")
        .select("source_key", "source_size", weight),
        "sources",
    )
    targets, mix_words = _compute_source_targets(
        sources, total_words, settings.max_repeats
    )
    block_words = max(
        1, min(settings.max_block_words, mix_words // settings.min_blocks)
    )
    n_blocks = round(mix_words / block_words)
    blocks = _apportion_blocks(
        targets, n_blocks, block_words, settings.blocks_per_shard
    )
    streams = store(_assign_offsets(doc_sizes, targets), "streams")
    return MixPlan(streams, store(blocks, "blocks"), block_words, settings.max_repeats)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    weight_index = (col("position") % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    ranked_sources = with_position(sources, [], ["unnamed", "source"])
    return ranked_sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, total_words: int | None, max_repeats: int
) -> tuple[DataFrame, int]:
    """Return each source's `target` and their sum, which is `total_words` capped at capacity."""
    weight = col("weight")
    capacity = col("source_size") * max_repeats

    def sum_columns(*columns: Column) -> list[float]:
        return [total or 0 for total in sources.agg(*map(F.sum, columns)).first()]

    corpus_words, total_capacity = sum_columns(
        col("source_size"), when(weight > 0, capacity)
    )
    mix_words = min(
        corpus_words if total_words is None else total_words, total_capacity
    )
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        capped_words, uncapped_weight = sum_columns(
            when(is_capped, capacity), when(~is_capped, weight)
        )
        next_estimate = (
            (mix_words - capped_words) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_estimate <= words_per_weight or math.isclose(
            next_estimate, words_per_weight, rel_tol=1e-14
        ):
            target = least(weight * words_per_weight, capacity.cast("double"))
            return (
                sources.select("source_key", "source_size", target.alias("target")),
                mix_words,
            )
        words_per_weight = next_estimate


def _apportion_blocks(
    targets: DataFrame, n_blocks: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate `n_blocks` by highest quotient. A source gets at most enough to cover its target."""
    last_block = ceil(col("target") / block_words) - 1
    chunk_starts = sequence(lit(0), last_block, lit(_QUOTIENTS_PER_ROW))
    chunk_blocks = sequence(
        "block", least(col("block") + _QUOTIENTS_PER_ROW - 1, last_block)
    )
    candidates = (
        targets.filter(col("target") > 0)
        .select("source_key", "target", explode(chunk_starts).alias("block"))
        .repartition(
            targets.sparkSession.sparkContext.defaultParallelism, "source_key", "block"
        )
        .withColumn("block", explode(chunk_blocks))
        .withColumn("inverse_quotient", (2 * col("block") + 1) / col("target"))
    )
    shard = _int_div(col("position"), blocks_per_shard)
    return (
        with_position(candidates, [], ["inverse_quotient", "source_key"])
        .filter(col("position") < n_blocks)
        .select("source_key", "block", shard.alias("shard"))
    )


def _assign_offsets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute `offset` as the exclusive prefix sum of word counts per source, ordered by `draw`."""

    def exclusive_prefix_sum(
        column: str, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    lane_keys = ["source_key", "lane"]
    bucketed_docs = doc_sizes.withColumn("lane", shiftright("draw", 64 - _LANE_BITS))
    lane_offsets = (
        bucketed_docs.groupBy(lane_keys)
        .agg(F.sum("size").alias("lane_size"))
        .withColumn(
            "lane_offset", exclusive_prefix_sum("lane_size", ["source_key"], ["lane"])
        )
        .join(targets, "source_key")
    )
    offset = col("lane_offset") + exclusive_prefix_sum(
        "size", lane_keys, ["draw", "key"]
    )
    return bucketed_docs.join(lane_offsets, lane_keys).select(
        "key", "source_key", "size", "source_size", "target", offset.alias("offset")
    )


def _encode_source_key() -> Column:
    """Encode `source` as a non-null join key, so equi-joins keep rows with a null source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _decode_source_key() -> Column:
    key = col("source_key")
    return when(key != "", substr(key, lit(2))).alias("source")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
