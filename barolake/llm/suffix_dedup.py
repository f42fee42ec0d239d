"""Remove all duplicate substrings of at least ``length`` bytes using a sparse suffix array.

Sorting a suffix for every byte would shuffle ``length`` times the corpus size. Instead, each window
of ``length`` bytes selects a content-defined anchor (a minimizer) in its first half, so identical
windows select the same anchor and adjacent windows usually share one. Each anchor's suffix extends
to the end of its last window and is stored with its left context: the bytes of its first window
that precede the anchor.

1. Drop suffixes whose stem (the part common to all their windows) has a unique hash.
2. Merge-sort the rest with ``string_merge``, which also yields longest common prefix (LCP) lengths.
3. Mark a window as a duplicate if another suffix matches it on both sides of the anchor.

Hashes are used only for pruning; every removal is verified by byte comparison. A hot stem, one too
frequent for a single task, emits a suffix per window instead, and those can be split across tasks
at any point.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.blocks import HASH_BITS, CountLookup, with_corpus_counts
from barolake.llm.corpus import KEY_TYPE
from barolake.llm.repeats import Texts
from barolake.llm.string_merge import common_prefix_lengths, scan_sorted
from barolake.sources.scratch import materialize, passing_steps, shuffles_released

PIECE_BYTES = 2**18
MAX_REACH = 128

# Each sort key is prefixed with a type tag so that the two types do not interleave.
_ANCHORED, _WINDOW = b"a", b"w"
_SPANS = f"key {KEY_TYPE}, start bigint, end bigint"
_CANDIDATES = f"{_SPANS}, string binary, before binary"
_RESULT = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, range_rows: int = 50_000
) -> DataFrame:
    """Remove duplicate substrings of at least ``length`` bytes from each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.

    Texts are processed in full as UTF-8, with null treated as empty. A byte is removed if it lies
    in a ``length``-byte substring that also occurs elsewhere, in the same text or another. All
    occurrences are removed, and a removal may split a multi-byte character. Spans are maximal and
    end-exclusive. Each input row is a separate document, even if its id is null or the row is a
    duplicate. Other columns are ignored. ``range_rows`` is the number of suffixes that a task
    merges at a time.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    spark = docs.sparkSession
    processor = _WindowProcessor(length, range_rows)
    texts = Texts.of(docs)
    with shuffles_released(spark), passing_steps(spark) as checkpoint:
        candidates = with_corpus_counts(
            _split_long_texts(texts.folded, length),
            texts.n_bytes,
            (processor.reach + 1) // 2,
            processor.stem_hashes,
            processor.candidates,
            _CANDIDATES,
        )
        candidates = checkpoint(candidates)
        is_suffix = F.col("string").isNotNull()
        suffixes = candidates.filter(is_suffix).drop("end")
        duplicates = scan_sorted(
            suffixes, processor.splitter(), range_rows, processor.repeats, _SPANS
        )
        duplicates = duplicates.union(
            candidates.filter(~is_suffix).select("key", "start", "end")
        )
        span = F.struct("start", "end")
        spans = materialize(
            duplicates.groupBy("key").agg(F.collect_set(span).alias("spans"))
        )
    return texts.rows.join(spans, "key", "left").mapInArrow(_remove_spans, _RESULT)


def _split_long_texts(texts: DataFrame, length: int) -> DataFrame:
    """Split long texts into overlapping segments so that each window lies in exactly one."""
    last_window_start = F.octet_length("text") - length
    offsets = F.sequence(F.lit(0), last_window_start, F.lit(PIECE_BYTES))
    segments = F.transform(
        offsets,
        lambda offset: F.struct(
            offset.cast("bigint").alias("offset"),
            F.substring("text", offset + 1, F.lit(PIECE_BYTES + length - 1)).alias(
                "text"
            ),
        ),
    )
    return texts.filter(last_window_start >= 0).select("key", F.inline(segments))


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side duplicate detection for fixed-length byte windows."""

    length: int
    range_rows: int

    @property
    def reach(self) -> int:
        """The number of leading positions in a window from which its anchor is selected."""
        return min(self.length // 2, MAX_REACH)

    @property
    def stem(self) -> int:
        """The number of bytes, starting at an anchor, common to all its windows."""
        return self.length - self.reach + 1

    def splitter(self) -> Column:
        """Return a range bound for each string that keeps suffixes with the same stem together."""
        is_window = F.substring("string", 1, 1) == F.lit(_WINDOW)
        return F.when(is_window, F.col("string")).otherwise(
            F.substring("string", 1, self.stem)
        )

    def stem_hashes(self, block: pa.Table) -> np.ndarray:
        """Return the hash of every anchor's stem."""
        return np.concatenate(
            [self._anchors(c)[1] for _, c in arrays.iter_chunks(block["text"])]
        )

    def candidates(self, block: pa.Table, counts: CountLookup) -> pa.Table:
        """Return the block's distinct candidate suffixes and the spans duplicated within it."""
        offsets = block["offset"].to_pylist()
        seen, duplicate_spans = {}, defaultdict(list)

        def record_occurrence(
            tag: bytes, substring: bytes, anchor_offset: int, row: int, start: int
        ) -> bool:
            """Record a substring anchored at ``anchor_offset`` and return whether it is new."""
            entry = seen.setdefault((tag, substring, anchor_offset), [row, start, 0])
            entry[2] += 1
            if entry[2] == 2:
                duplicate_spans[entry[0]].append([entry[1], entry[1] + len(substring)])
            if entry[2] > 1:
                _append_span(duplicate_spans[row], start, start + len(substring))
            return entry[2] == 1

        for first_row, chunk in arrays.iter_chunks(block["text"]):
            anchors, stem_hashes = self._anchors(chunk)
            frequency = counts(stem_hashes)
            texts = chunk.to_pylist()
            anchors = np.column_stack([anchors, frequency > self.range_rows])[
                frequency > 1
            ]
            for text_idx, start, anchor, end, is_hot in anchors.tolist():
                row, substring = first_row + text_idx, texts[text_idx][start:end]
                tag, doc_offset = b"" if is_hot else _ANCHORED, offsets[row] + start
                if (
                    record_occurrence(tag, substring, anchor - start, row, doc_offset)
                    and is_hot
                ):
                    for i in range(len(substring) - self.length + 1):
                        record_occurrence(
                            _WINDOW,
                            substring[i : i + self.length],
                            0,
                            row,
                            doc_offset + i,
                        )

        # Salt identical windows with the block id so that splitters can fall between them.
        salts = {_ANCHORED: b"", _WINDOW: block["block"][0].as_py().to_bytes(8)}
        records = [
            (row, *span, None, None)
            for row in duplicate_spans
            for span in _merge_spans(duplicate_spans[row])
        ]
        records += [
            (
                row,
                start + anchor_offset,
                None,
                tag + substring[anchor_offset:] + salts[tag],
                substring[:anchor_offset][::-1],
            )
            for (tag, substring, anchor_offset), (row, start, _) in seen.items()
            if tag
        ]
        rows, starts, ends, strings, left_contexts = (
            zip(*records, strict=True) if records else [()] * 5
        )
        return pa.table(
            {
                "key": block["key"].take(pa.array(rows, pa.int64())),
                "start": pa.array(starts, pa.int64()),
                "end": pa.array(ends, pa.int64()),
                "string": pa.array(strings, pa.binary()),
                "before": pa.array(left_contexts, pa.binary()),
            }
        )

    def repeats(self, suffixes: pa.Table, lcps: np.ndarray) -> pa.Table:
        """Return, for each sorted suffix, the span of its windows that occur in another suffix.

        ``before`` holds the anchor's left context, reversed. For windows starting ``anchor_offset``
        bytes before the anchor, suffixes that match to its right are adjacent in suffix order, and
        those that match to its left are adjacent when sorted by ``before``.
        """
        left_contexts = suffixes["before"]
        left_order = pc.sort_indices(left_contexts).to_numpy()
        left_lcps = common_prefix_lengths(left_contexts.take(left_order).to_pylist())
        left_ranks = np.argsort(left_order)
        left_lengths = pc.binary_length(left_contexts).to_numpy()
        right_lengths = pc.binary_length(suffixes["string"]).to_numpy() - 1

        left_extent, right_extent = np.zeros((2, len(suffixes)), np.int64)
        for anchor_offset in range(self.reach):
            n_remaining = self.length - anchor_offset
            rows = np.flatnonzero(
                (left_lengths >= anchor_offset) & (right_lengths >= n_remaining)
            )
            right_groups = np.cumsum(lcps - 1 < n_remaining)[rows]
            window_keys = (
                right_groups << 32
                | np.cumsum(left_lcps < anchor_offset)[left_ranks[rows]]
            )
            order = np.argsort(window_keys, kind="stable")
            is_duplicate = ~arrays.run_start_mask(window_keys[order])
            rows = rows[order[is_duplicate | np.roll(is_duplicate, -1)]]
            left_extent[rows], right_extent[rows] = anchor_offset, np.maximum(
                right_extent[rows], n_remaining
            )
        anchor = suffixes["start"].to_numpy()
        spans = pa.table(
            {
                "key": suffixes["key"],
                "start": anchor - left_extent,
                "end": anchor + right_extent,
            }
        )
        return spans.filter(right_extent > 0)

    def _anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, first window start, anchor, last window end) rows and stem hashes."""
        data, sizes = arrays.unpack_binary(texts, np.uint8)
        hashes = arrays.sliding_uint64(data)[:-1] << 8 * max(8 - self.stem, 0)
        hashes = (hashes * arrays.GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
            len(data), dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            shift = min(width, self.reach - width)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            width = width + shift

        offsets = arrays.run_offsets(sizes)
        start_limits = offsets[1:] - self.length + 1
        is_run_start = arrays.run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        first = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(offsets, first, "right") - 1
        last = np.minimum(np.append(first[1:], len(hashes)), start_limits[text_idx]) - 1
        first, text_idx, last = (
            values[first <= last] for values in (first, text_idx, last)
        )

        anchor = (hashes[first] & 0xFFFFFFFF).astype(np.int64)
        stem_hashes = (
            arrays.span_hashes(data, anchor, anchor + self.stem) >> 64 - HASH_BITS
        )
        positions = (
            np.column_stack([first, anchor, last + self.length])
            - offsets[text_idx, None]
        )
        return np.column_stack([text_idx, positions]), stem_hashes


def _append_span(spans: list[list[int]], start: int, end: int) -> None:
    """Append a span, merging it into the last one if it starts within it or at its end."""
    if spans and spans[-1][0] <= start <= spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], end)
    else:
        spans.append([start, end])


def _merge_spans(spans: list) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        _append_span(merged, start, end)
    return merged


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, chunk in arrays.iter_chunks(batch["text"]):
            rows, texts = batch.slice(first_row, len(chunk)), chunk.to_pylist()
            spans, deduped_texts = [], []
            for text, raw_spans in zip(texts, rows["spans"].to_pylist(), strict=True):
                removed = _merge_spans(
                    [(span["start"], span["end"]) for span in raw_spans or ()]
                )
                bounds = [0, *(bound for span in removed for bound in span), len(text)]
                deduped_texts.append(
                    b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                )
                spans.append([tuple(span) for span in removed])
            n_bytes = np.array([len(text) for text in texts], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": rows["key"].field("doc_id"),
                    "n_bytes": n_bytes,
                    "n_removed": n_bytes
                    - np.array([len(text) for text in deduped_texts], np.int64),
                    "spans": pa.array(spans, rows["spans"].type),
                    "kept": pa.array(deduped_texts, pa.binary()),
                }
            )
