"""Distributed merge sort of byte strings that tracks longest common prefix (LCP) lengths.

Based on Bingmann, Sanders and Schimek (IPDPS 2020). Each task sorts its strings into runs and
range-partitions them at sampled splitters. The segments are front-coded for the shuffle: each
string omits the prefix it shares with its predecessor. Each range is then merged with an LCP-aware
loser tree, whose comparisons skip the prefix already known to be equal.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm.arrays import run_offsets, run_start_mask
from barolake.llm.corpus import get_shuffle_partitions

MAX_RANGES = 2**17
OVERSAMPLING = 16

# Takes a range's sorted rows and each row's LCP length with its predecessor.
ScanFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def scan_sorted(
    rows: DataFrame,
    splitter: Column,
    range_rows: int,
    scan_fn: ScanFunction,
    schema: str,
) -> DataFrame:
    """Sort ``rows`` by the binary column ``string`` and apply ``scan_fn`` to each range.

    Ranges hold about ``range_rows`` rows and are bounded by sampled values of ``splitter``, of
    which at most ``MAX_RANGES`` are broadcast. A string equal to a splitter is sent to both
    adjacent ranges. ``rows`` is read three times and should be materialized as a table.
    """
    splitters = rows.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(rows, splitter, range_rows)
    )
    payload_type = rows.drop("string").schema.simpleString()
    segment_schema = f"range bigint, shared array<int>, tails array<binary>, payload array<{payload_type}>"

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _coalesce_batches(batches, range_rows):
            yield _front_code_by_range(run.sort_by("string"), splitters.value)

    def merge_range(runs: pa.Table) -> pa.Table:
        run_lcps = runs["shared"].to_pylist()
        tails = runs["tails"].to_pylist()
        cursors = run_offsets([len(run) for run in run_lcps]).tolist()
        order, strings, lcps = [], [], []
        for run, string, lcp in merge_runs(list(map(zip, run_lcps, tails))):
            order.append(cursors[run])
            cursors[run] += 1
            strings.append(string)
            lcps.append(lcp)
        merged = pa.Table.from_struct_array(pc.list_flatten(runs["payload"])).take(
            order
        )
        return scan_fn(
            merged.append_column("string", pa.array(strings)), np.array(lcps)
        )

    return (
        rows.mapInArrow(sort_runs, segment_schema)
        .groupBy("range")
        .applyInArrow(merge_range, schema)
    )


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, assuming the first ``known`` bytes are equal."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with its predecessor."""
    pairs = pairwise([b"", *strings])
    return np.array(
        [len(a) if a == b else common_prefix(a, b) for a, b in pairs], np.int32
    )


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of (LCP length, tail), yielding (run index, string, LCP length).

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. The LCP
    with the previous winner is therefore known for every loser on its path, and for its successor
    in the run. Of any two of these, the one with the longer LCP sorts first. Bytes are compared
    only on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [b""] * n_runs
    losers = [(0, -1)] * n_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, tail = next(iterators[run], (-1, b""))
        heads[run] = heads[run][:lcp] + tail
        return run, lcp

    def update_node(node: int, candidate: tuple[int, int]) -> tuple[int, int]:
        (run, run_lcp), (other_run, other_lcp) = candidate, losers[node]
        if run_lcp < other_lcp:
            losers[node] = candidate
            return other_run, other_lcp
        if run_lcp > other_lcp or run_lcp < 0:
            return candidate
        pair_lcp = common_prefix(heads[run], heads[other_run], run_lcp)
        if (
            heads[other_run][pair_lcp : pair_lcp + 1]
            < heads[run][pair_lcp : pair_lcp + 1]
        ):
            run, other_run = other_run, run
        losers[node] = other_run, pair_lcp
        return run, run_lcp

    winners = losers + [advance(run) for run in range(n_runs)]
    for node in range(n_runs - 1, 0, -1):
        losers[node] = winners[2 * node + 1]
        winners[node] = update_node(node, winners[2 * node])

    run, lcp = winners[1] if n_runs else (0, -1)
    while lcp >= 0:
        yield run, heads[run], lcp
        winner, node = advance(run), n_runs + run
        while node := node // 2:
            winner = update_node(node, winner)
        run, lcp = winner


def _sample_range_bounds(
    rows: DataFrame, splitter: Column, range_rows: int
) -> list[bytes]:
    n_rows = rows.count()
    n_ranges = min(max(n_rows // range_rows, get_shuffle_partitions(rows)), MAX_RANGES)
    stride = max(n_rows // (n_ranges * OVERSAMPLING), 1)
    sample = (
        rows.filter(F.pmod(F.xxhash64("*"), F.lit(stride)) == 0)
        .select(splitter)
        .toArrow()
    )
    return sorted(set(sorted(sample[0].to_pylist())[OVERSAMPLING::OVERSAMPLING]))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _front_code_by_range(run: pa.Table, splitters: list[bytes]) -> pa.RecordBatch:
    strings = run["string"].to_pylist()
    assignments = []
    for row, string in enumerate(strings):
        range_id = bisect_left(splitters, string)
        assignments.append((range_id, row))
        if range_id < len(splitters) and splitters[range_id] == string:
            assignments.append((range_id + 1, row))
    range_ids, rows = np.array(sorted(assignments)).T
    strings = [strings[row] for row in rows.tolist()]

    starts = np.flatnonzero(run_start_mask(range_ids))
    lcps = common_prefix_lengths(strings)
    lcps[starts] = 0
    columns = {
        "shared": pa.array(lcps),
        "tails": pa.array([s[n:] for s, n in zip(strings, lcps.tolist(), strict=True)]),
        "payload": run.drop_columns("string")
        .take(rows)
        .to_struct_array()
        .combine_chunks(),
    }
    offsets = np.append(starts, len(rows)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch({"range": range_ids[starts], **lists})
