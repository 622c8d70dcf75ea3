"""Mix data sources according to target weights using built-in Spark functions.

1. Allocate the token budget by weight. Each source is capped at `max_epochs` times its size, and
   any excess is redistributed to the other sources.
2. Concatenate each source's documents, once per epoch, and split them into fixed-size blocks.
3. Allocate block slots with the Sainte-Laguë method: the next slot goes to the source with the highest
   quotient `target / (2 * allocated_blocks + 1)`. Consecutive slots form a shard, so every shard has
   integer quotas and any prefix of the shards is also proportional. A source receives slots until it
   reaches its target, and its last block is truncated to the remaining token count.
4. Fill each source's slots with blocks in seeded random order, one epoch at a time.

Tokens are words. Only document sizes are shuffled until `MixPlan.passages` retrieves the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.expressions import SPACE, WORD, matches, word_count
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.plans.ordered import ordered_groups, running_sum
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import materialize, materialize_all

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

_SORT_HASH_BITS = 48
_SLOTS_PER_RANGE = 4096
_MAX_BROADCAST_SOURCES = 100_000


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of zero."""

    def get_weight(source: Column, _index: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights to sources in round-robin order."""
    return lambda _source, index: F.get(
        F.lit(list(map(float, weights))), (index % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. `budget` is a multiple of the corpus size; `shard_blocks` is the blocks per shard."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 2048
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and epochs, blocks and shards not empty"
            )


@dataclass(frozen=True)
class MixPlan:
    """The tables that define a mix. Sources are keyed by `source_no`, documents by (`source_no`, `offset`).

    - `sources`: source_no, source, source_size, weight, target
    - `layout`: source_no, offset (token offset within the source), doc_id, text_hash, size
    - `quotas`: shard, source_no, quota (blocks in this shard), first_seat (blocks in earlier shards), tokens
    - `spans`: shard, source_no, block, offset, epoch, first_word, n_words (the document's words in the block)
    """

    sources: DataFrame
    layout: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size` and words used (`taken`), with its `source_size` and `target`."""
        words_used = self.spans.groupBy("source_no", "offset").agg(
            F.sum("n_words").alias("words")
        )
        non_empty = self.layout.filter("size > 0").join(
            words_used, ["source_no", "offset"], "left"
        )
        docs = non_empty.unionByName(
            self.layout.filter("size = 0"), allowMissingColumns=True
        )
        return docs.join(self.sources, "source_no").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(words, 0L) AS taken",
            "source",
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return each span with its `text`. `docs` must be the documents the plan was built from."""
        span = F.struct("shard", "block", "epoch", "first_word", "n_words")
        doc_spans = self.spans.groupBy("source_no", "offset").agg(
            F.collect_list(span).alias("spans")
        )
        doc_spans = doc_spans.join(
            self.layout.filter("size > 0"), ["source_no", "offset"]
        )
        join_key = F.struct("doc_id", "source", "text_hash").alias("doc")
        doc_spans = doc_spans.join(self.sources, "source_no").select(join_key, "spans")
        texts = (
            _add_text_hash(docs)
            .select(join_key, "text")
            .repartition("doc")
            .dropDuplicates(["doc"])
        )
        tokenized = texts.join(doc_spans, "doc").withColumn(
            "words", matches("text", f"{WORD}{SPACE}*")
        )
        return tokenized.select("doc", "words", F.inline("spans")).selectExpr(
            "doc.doc_id",
            "doc.source",
            "shard",
            "block",
            "epoch",
            "first_word",
            "n_words",
            "array_join(slice(words, CAST(first_word AS INT) + 1, CAST(n_words AS INT)), '') AS text",
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of `docs` (doc_id, source, text). The plan is deterministic for given rows and config.

    Null sources and ids are treated as regular values, and null text has no words. Rows are deduplicated
    on all three columns. Sources with no words or no positive weight contribute nothing. Quotient ties go
    to the earlier source. If the sources cannot fill the budget, the mix is capped at their capacity.
    Each source contributes its target, rounded to the nearest word. Texts count in full and may span many
    blocks, other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = _add_text_hash(docs).select(
        "doc_id", "source", "text_hash", word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources = _set_targets(doc_sizes, config)

    source_ids = sources.selectExpr("source AS name", "source_no")
    numbered = doc_sizes.join(source_ids, F.expr("source <=> name")).drop(
        "source", "name"
    )
    hashed = numbered.withColumn("lot", _sort_hash(config.seed, "doc_id", "text_hash"))
    layout, quotas = materialize_all(
        _add_prefix_sum(hashed, F.col("size"), ["doc_id", "text_hash"], "offset"),
        _allocate_slots(sources, config),
    )

    chunks = _split_into_blocks(
        layout.join(sources.select("source_no", "source_size"), "source_no"), config
    )
    slots = quotas.selectExpr(
        "*", "explode(sequence(first_seat, first_seat + quota - 1)) AS seat"
    ).selectExpr(
        "shard",
        "source_no",
        "seat",
        f"tokens - (seat - first_seat) * {config.block_tokens} AS missing",
    )
    # Force sort-merge joins: Spark's estimates ignore rows added by explode, so it would broadcast all blocks.
    selected = _assign_block_slots(chunks, config).join(
        slots.hint("merge"), ["source_no", "seat"]
    )
    spans = chunks.join(selected.hint("merge"), ["source_no", "block"]).filter(
        "place < missing"
    )
    spans = spans.withColumn("n_words", F.expr("least(n_words, missing - place)"))
    columns = [
        "shard",
        "source_no",
        "block",
        "offset",
        "epoch",
        "first_word",
        "n_words",
    ]
    return MixPlan(sources, layout, quotas, spans.select(*columns))


def _add_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "source", "text", F.xxhash64("text").alias("text_hash")
    )


def _set_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    flagged = totals.withColumn("unnamed", F.isnull("source"))
    numbered, n_sources = assign_sequential_ids(
        flagged, ["unnamed", "source"], "source_no"
    )
    weight = F.greatest(
        config.weights(F.col("source"), F.col("source_no") - 1).cast("double"),
        F.lit(0.0),
    )
    sources = numbered.withColumns(
        {"weight": weight, "most": F.col("source_size") * config.max_epochs}
    )
    corpus_size, capacity = sources.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, most, 0))"
    ).first()
    budget = float(min(config.budget * (corpus_size or 0), capacity or 0))

    # Sort by descending capacity per unit weight. For each prefix, assume all other sources are capped and
    # split the remaining budget. Incorrect prefixes underestimate tokens per weight, so take the maximum.
    weighted = sources.filter("weight > 0").selectExpr(
        "*", "true AS everyone", "-most / weight AS fullness"
    )
    cumulative = ordered_groups(weighted, ["everyone"], ["fullness", "source_no"]).add(
        their_most=running_sum(F.col("most")), their_weight=running_sum(F.col("weight"))
    )
    remaining_budget = budget - (F.lit(capacity or 0) - F.col("their_most"))
    (tokens_per_weight,) = cumulative.rows.agg(
        F.max(remaining_budget / F.col("their_weight"))
    ).first()

    target = F.least(
        F.col("most").cast("double"), F.col("weight") * (tokens_per_weight or 0.0)
    )
    sources = sources.select(
        "source_no", "source", "source_size", "weight", target.alias("target")
    )
    return F.broadcast(sources) if n_sources <= _MAX_BROADCAST_SOURCES else sources


def _allocate_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate slots by descending quotient, one per full or partial block of each source's target."""
    block_size = config.block_tokens
    ranges = sources.selectExpr(
        "source_no", "target", "CAST(round(target) AS BIGINT) AS due"
    ).filter("due > 0")
    ranges = ranges.withColumn("last", F.expr(f"(due - 1) DIV {block_size}"))
    ranges = ranges.selectExpr(
        "*", f"explode(sequence(0L, last, {_SLOTS_PER_RANGE}L)) AS first"
    )
    repartitioned = ranges.repartition(
        shuffle_partitions(sources.sparkSession), "source_no", "first"
    )
    slots = F.expr(
        f"explode(sequence(first, least(last, first + {_SLOTS_PER_RANGE - 1})))"
    )
    quotients = repartitioned.withColumn("seat", slots).selectExpr(
        "source_no",
        "seat",
        "-target / (2 * seat + 1) AS minus_quotient",
        f"least({block_size}, due - seat * {block_size}) AS tokens",
    )
    ranked, _ = assign_sequential_ids(
        quotients, ["minus_quotient", "source_no", "seat"], "rank"
    )
    return ranked.groupBy(
        F.expr(f"(rank - 1) DIV {config.shard_blocks}").alias("shard"), "source_no"
    ).agg(
        F.count("*").alias("quota"),
        F.min("seat").alias("first_seat"),
        F.sum("tokens").alias("tokens"),
    )


def _split_into_blocks(layout: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents at block boundaries for each epoch. `place` is the chunk's offset in its block."""
    block_size = config.block_tokens
    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    doc_epochs = layout.filter("size > 0").withColumn("epoch", epochs)
    positioned = doc_epochs.withColumn("start", F.expr("epoch * source_size + offset"))
    blocks = F.expr(
        f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
    )
    first = f"greatest(block * {block_size} - start, 0)"
    stop = f"least((block + 1) * {block_size} - start, size)"
    return positioned.withColumn("block", blocks).selectExpr(
        "*",
        f"{first} AS first_word",
        f"{stop} - {first} AS n_words",
        f"greatest(start - block * {block_size}, 0) AS place",
    )


def _assign_block_slots(chunks: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each block a slot (`seat`) within its source. The partial block, if any, comes last."""
    is_partial = F.expr(
        f"(block + 1) * {config.block_tokens} > source_size * {config.max_epochs}"
    )
    sort_epoch = (
        F.when(is_partial, config.max_epochs).otherwise(F.col("epoch")).cast("bigint")
    )
    sort_key = F.shiftleft(sort_epoch, _SORT_HASH_BITS) + _sort_hash(
        config.seed, "source_no", "block"
    )
    blocks = chunks.filter("place = 0").select(
        "source_no", "block", sort_key.alias("lot")
    )
    return _add_prefix_sum(blocks, F.lit(1), ["block"], "seat")


def _sort_hash(seed: int, *columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _SORT_HASH_BITS)


def _add_prefix_sum(
    df: DataFrame, value: Column, tiebreakers: Sequence[str], output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each source, ordered by the sort key `lot`.

    Sort keys are uniformly distributed, so their leading bits split even the largest source evenly.
    """
    slice_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    sliced = df.withColumn("slice", F.shiftright("lot", _SORT_HASH_BITS - slice_bits))

    def prefix_sum(
        amount: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    keys = ["source_no", "slice"]
    totals = sliced.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys, prefix_sum(F.col("total"), ["source_no"], ["slice"]).alias("carry")
    )
    summed = sliced.join(offsets, keys).withColumn(
        output_col, F.col("carry") + prefix_sum(value, keys, ["lot", *tiebreakers])
    )
    return summed.drop("slice", "carry", "lot")
