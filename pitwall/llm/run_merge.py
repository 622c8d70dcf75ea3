"""Distributed external merge of locally sorted runs of text lines into one globally ordered table.

Boundaries partition the key space into ranges and split each run into blocks that fall within one range.
Spark shuffles whole blocks rather than individual lines. Each range is then merged with a loser tree that
buffers one block per run. Blocks are sorted by the last line of the preceding block, so they arrive in the
order the merge consumes them (Knuth's forecasting, TAOCP 5.4.6). The number of lines per range is bounded,
which also bounds each tree's memory use regardless of the number of runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import constant_array
from pitwall.llm.tasks import rows_to_columns, map_partitions
from pitwall.session import shuffle_partitions
from pitwall.sources.scratch import materialize

# One block of a run, with the preceding line (`after`) and the following line (`until`), if any.
RUN_SCHEMA = "after string, lines array<string>, until string"

_BLOCK_LINES = 256
_BLOCKS_PER_BATCH = 32
_RANGE_LINES = 500_000
_SAMPLES_PER_RANGE = 32


def loser_tree_merge[T](runs: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted runs with one comparison per tree level. Ties go to the earlier run."""
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    # Node n has children 2n and 2n + 1, and run r is leaf num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def sorted_run(lines: Iterable[str], block_lines: int = _BLOCK_LINES) -> list[Sequence]:
    """Sort lines into a single run and return its blocks as `RUN_SCHEMA` columns."""
    blocks = list(batched(sorted(lines), block_lines))
    prev_lines = [None, *(block[-1] for block in blocks)]
    next_lines = [*(block[0] for block in blocks[1:]), None]
    return rows_to_columns(list(zip(prev_lines, blocks, next_lines)), 3)


def merge_runs(runs_df: DataFrame, range_lines: int = _RANGE_LINES) -> DataFrame:
    """Merge materialized runs, returning each `line` with its zero-based `position` in code point order.

    Lines must be unique. Range boundaries are full lines, so a common prefix does not cause skew.
    Each range holds at most roughly `range_lines` lines.
    """
    boundaries = _choose_range_boundaries(runs_df, range_lines)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        sub_blocks = (
            row
            for block in _iter_blocks(batches)
            for row in _split_block_by_range(block, boundaries)
        )
        return (
            rows_to_columns(rows, 4) for rows in batched(sub_blocks, _BLOCKS_PER_BATCH)
        )

    blocks_df = map_partitions(
        runs_df,
        split_blocks,
        "part int, after string, lines array<string>, continues boolean",
    )
    sorted_df = blocks_df.repartitionById(
        len(boundaries) + 1, "part"
    ).sortWithinPartitions("part", "after")
    merged_df = materialize(
        map_partitions(sorted_df, _merge_ranges, "part int, place bigint, line string")
    )

    range_sizes = dict(merged_df.groupBy("part").count().collect())
    offsets = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(len(boundaries))), initial=0
    )
    range_offset = constant_array(list(offsets), "bigint")[F.col("part")]
    return merged_df.select((range_offset + F.col("place")).alias("position"), "line")


def _choose_range_boundaries(runs_df: DataFrame, range_lines: int) -> list[str]:
    """Choose range boundaries from a fixed-size sample per range.

    Targets one range per shuffle partition, or more if the ranges would exceed `range_lines`.
    """
    total = runs_df.agg(F.sum(F.size("lines"))).first()[0] or 0
    num_ranges = max(
        min(shuffle_partitions(runs_df.sparkSession), total // _BLOCK_LINES),
        ceil(total / range_lines),
    )
    if num_ranges < 2:
        return []
    stride = max(total // (num_ranges * _SAMPLES_PER_RANGE), 1)
    lines_df = runs_df.select(F.explode("lines").alias("line"))
    sample = sorted(
        line
        for (line,) in lines_df.filter(f"pmod(xxhash64(line), {stride}) = 0").collect()
    )
    return sorted(
        {
            sample[range_id * len(sample) // num_ranges]
            for range_id in range(1, num_ranges)
            if sample
        }
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield blocks as dicts, converting only a few to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_BATCH):
            yield from batch.slice(start, _BLOCKS_PER_BATCH).to_pylist()


def _split_block_by_range(block: dict, boundaries: Sequence[str]) -> Iterator[tuple]:
    """Split a block at the range boundaries. `after` is null for a run's first block in each range."""

    def get_range_id(line: str | None) -> int | None:
        return None if line is None else bisect_left(boundaries, line)

    for range_id, lines in groupby(block["lines"], get_range_id):
        prev_line = block["after"] if get_range_id(block["after"]) == range_id else None
        yield range_id, prev_line, list(lines), get_range_id(block["until"]) == range_id


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for range_id, blocks in groupby(_iter_blocks(batches), itemgetter("part")):
        for indexed_lines in batched(
            enumerate(_merge_range(blocks)), _BLOCK_LINES * _BLOCKS_PER_BATCH
        ):
            yield [[range_id] * len(indexed_lines), *zip(*indexed_lines)]


def _merge_range(blocks: Iterator[dict]) -> Iterator[str]:
    first_blocks, remaining_blocks = [], iter(())
    for block in blocks:
        if block["after"] is not None:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: dict) -> Iterator[str]:
        yield from block["lines"]
        while block["continues"]:
            block = next(remaining_blocks)
            yield from block["lines"]

    return loser_tree_merge([iter_run(block) for block in first_blocks])
