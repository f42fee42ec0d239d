"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

1. Items and documents are normalised into templates: lower-case words, with a typed placeholder
   (slot) for each number, unit and name. A name is a capitalised word that is not a common word.
   "Mary Ann" and "two hundred" each fill one slot, and a name is identified by its last word. A
   second template keeps names as plain words, to catch copies with different letter case.
2. Sliding windows of template tokens are hashed and joined on the hash. A Bloom filter of at most
   32 MB, built on the item windows, prunes nearly all corpus windows before the join. A window
   with less than a third plain words would match any list of numbers or names, so it is hashed
   with its slot values and only matches exactly.
3. Windows that match at the same relative offset form an alignment. It is consistent if each name
   or number repeated in the item maps to a single value in the document, and distinct names stay
   distinct. An inconsistent alignment only resembles the item, so only its literal matches count.

Texts are not truncated. Null and empty texts never match, nor do items with fewer than
``MIN_ITEM_TOKENS`` tokens, which would match ordinary prose. Items are deduplicated by text, keeping
the minimum id. Null and duplicate ids are allowed, and each input row produces one result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.corpus import KEY_TYPE, row_key, exclude_keys
from barolake.llm.lexicon import COMMON_WORDS, NUMBER_WORDS, UNIT_WORDS
from barolake.llm.words import (
    DIGIT,
    LOWER,
    UPPER,
    Characters,
    Words,
    WordSet,
    iter_character_chunks,
)
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize, passing_steps

MIN_ITEM_TOKENS = 5
MAX_FILTER_BITS = 2**28

WORD, NUMBER, UNIT, NAME = range(4)
_COMMON, _NUMBERS, _UNITS = map(WordSet, (COMMON_WORDS, NUMBER_WORDS, UNIT_WORDS))
_WINDOWS_SCHEMA = (
    f"key {KEY_TYPE}, n_tokens bigint, start bigint, width bigint, window bigint, "
    "first_word bigint, last_word bigint, slots array<struct<kind: tinyint, value: bigint>>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """An item matches if windows of ``width`` cover at least ``tokens`` tokens or ``share`` of it."""

    width: int = 8
    tokens: int = 13
    share: float = 0.7


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per matching pair of document (``key``) and benchmark item.

    ``matched_tokens`` and ``matched_share`` measure how much of the item was matched.
    ``reparameterised`` is true if any matched part has different slot values.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    items = items.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    with passing_steps(docs.sparkSession) as checkpoint:
        item_windows = checkpoint(_item_windows(items, thresholds.width))
        doc_windows = _document_windows(docs, item_windows).select(
            "key", "start", "window", "slots"
        )
        renames = {"key": "item", "start": "item_start", "slots": "item_slots"}
        matches = join_skewed(
            doc_windows, item_windows.withColumnsRenamed(renames), ["window"]
        )
        meets_min_tokens = F.col("matched_tokens") >= thresholds.tokens
        meets_min_share = F.col("matched_share") >= thresholds.share
        return materialize(
            _compute_item_coverage(matches).filter(meets_min_tokens | meets_min_share)
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum match metrics for each row."""
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, thresholds)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_share").alias("matched_share"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_share", F.lit(0.0)).alias("matched_share"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns."""
    return exclude_keys(docs, find_benchmark_matches(docs, benchmark, thresholds))


def _compute_item_coverage(matches: DataFrame) -> DataFrame:
    """Aggregate window matches into item coverage. Arrays stay within a few times the item length."""
    positions = F.sequence("first_word", "last_word")
    substitutions = F.zip_with(
        "item_slots",
        "slots",
        lambda old, new: F.struct(
            old["kind"].alias("kind"),
            old["value"].alias("old"),
            new["value"].alias("new"),
        ),
    )
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = matches.groupBy("key", "item", "n_tokens", offset).agg(
        _collect_union(positions).alias("covered"),
        _collect_union(F.when(F.col("slots") == F.col("item_slots"), positions)).alias(
            "literal"
        ),
        _collect_union(substitutions).alias("fillings"),
    )
    is_consistent = _is_consistent(F.col("fillings"))
    matched = F.when(is_consistent, F.col("covered")).otherwise(F.col("literal"))
    totals = alignments.groupBy("key", "item", "n_tokens").agg(
        F.size(_collect_union(matched)).alias("matched"),
        F.size(_collect_union(F.col("literal"))).alias("literal"),
    )
    return totals.select(
        "key",
        F.col("item.doc_id").alias("item_id"),
        F.col("matched").alias("matched_tokens"),
        (F.col("matched") / F.col("n_tokens")).alias("matched_share"),
        (F.col("matched") > F.col("literal")).alias("reparameterised"),
    )


def _collect_union(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _is_consistent(substitutions: Column) -> Column:
    """Check that each name or number maps to one value and that distinct names stay distinct.

    Units are exempt because they switch between singular and plural with their numbers.
    """

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    non_units = F.filter(
        substitutions, lambda substitution: substitution["kind"] != UNIT
    )
    names = F.filter(substitutions, lambda substitution: substitution["kind"] == NAME)
    return all_distinct(non_units["old"]) & all_distinct(names["new"])


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Return all item windows. An item shorter than ``width`` forms a single window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for template in _iter_templates(batches):
            item_widths = np.minimum(np.bincount(template.text), width)[template.text]
            for size in range(min(MIN_ITEM_TOKENS, width), width + 1):
                hashes = template.hashes(size)
                yield template.windows(size, hashes, item_widths[: len(hashes)] == size)

    return items.select(row_key().alias("key"), "text").mapInArrow(
        extract_windows, _WINDOWS_SCHEMA
    )


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``."""
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    n_filter_words = min(2 ** n_windows.bit_length(), MAX_FILTER_BITS // 64)
    shifts = (40, 46, 52, 58)

    # Each window sets four bits in one 64-bit word, so a membership test needs a single lookup.
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, int((window >> {s}) & 63))" for s in shifts)
    )
    word_index = F.col("window").bitwiseAND(n_filter_words - 1).alias("word")
    word_masks = (
        item_windows.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_filter_words, np.uint64)
    bloom_filter[word_masks["word"].to_numpy()] = (
        word_masks["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for template in _iter_templates(batches):
            for width in widths:
                hashes = template.hashes(width)
                yield template.windows(
                    width,
                    hashes,
                    _might_contain(hashes, broadcast_filter.value, shifts),
                )

    return docs.select(row_key().alias("key"), "text").mapInArrow(
        extract_windows, _WINDOWS_SCHEMA
    )


def _might_contain(
    hashes: np.ndarray, bloom_filter: np.ndarray, shifts: Sequence[int]
) -> np.ndarray:
    words = bloom_filter[(hashes & len(bloom_filter) - 1).view(np.int64)]
    all_set = np.ones_like(hashes)
    for shift in shifts:
        all_set &= words >> (hashes >> shift & 63)
    return all_set > 0


def _iter_templates(batches: Iterator[pa.RecordBatch]) -> Iterator["_Template"]:
    for batch in batches:
        for first_row, characters in iter_character_chunks(batch["text"]):
            typed_words = _classify_words(characters)
            yield _Template(batch["key"][first_row:], typed_words, with_names=False)
            yield _Template(batch["key"][first_row:], typed_words, with_names=True)


class _TypedWords(NamedTuple):
    """Words, their kinds, and whether each one continues the preceding name or number."""

    words: Words
    kinds: np.ndarray
    continues: np.ndarray


def _classify_words(characters: Characters) -> _TypedWords:
    """Tokenise and classify words, treating a period or comma between digits as part of a number."""
    in_word = characters.kinds >= DIGIT
    code_units = characters.units
    separators = np.flatnonzero((code_units == ord(".")) | (code_units == ord(",")))
    in_word[separators] = (characters.kinds[separators - 1] == DIGIT) & (
        characters.kinds[separators + 1] == DIGIT
    )
    words = characters.words(in_word)
    first_char_kind = characters.kinds[words.starts]
    last_char_kind = characters.kinds[words.ends - 1]

    kinds = np.full(len(first_char_kind), WORD, np.int8)
    capitalised = np.flatnonzero((first_char_kind == UPPER) & (last_char_kind == LOWER))
    kinds[capitalised[~_COMMON.has(words.hashes[capitalised])]] = NAME
    kinds[_UNITS.has(words.hashes)] = UNIT
    is_number_word = _NUMBERS.has(words.hashes)
    kinds[(first_char_kind == DIGIT) | is_number_word] = NUMBER

    is_adjacent = words.starts - np.roll(words.ends, 1) == 1
    in_same_run = ~arrays.run_start_mask(kinds) & ~arrays.run_start_mask(words.text)
    return _TypedWords(
        words, kinds, in_same_run & (is_number_word | is_adjacent & (kinds == NAME))
    )


class _Template:
    """Template tokens for a batch of texts: the hash of each plain word or the kind of each slot."""

    def __init__(self, keys: pa.Array, typed_words: _TypedWords, with_names: bool):
        words, kinds, is_continuation = typed_words
        kinds = kinds if with_names else np.where(kinds == NAME, np.int8(WORD), kinds)
        offsets = np.append(
            np.flatnonzero(~is_continuation | (kinds == WORD)), len(kinds)
        )
        self.keys = keys
        self.n_words = words.per_text
        self.with_names = with_names
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.kinds, self.text = kinds[self.first], words.text[self.first]
        hash_sums = np.add.reduceat(words.hashes, self.first)
        self.values = np.where(self.kinds == NAME, words.hashes[self.last], hash_sums)
        self.tokens = np.where(
            self.kinds == WORD, self.values, self.kinds.astype(np.uint64)
        )
        # Both templates use the same positions, so their windows group into the same alignments.
        self.places = np.cumsum(~is_continuation)

    def hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window, using slot values if less than a third of it is plain words."""
        cumulative_words = arrays.run_offsets(self.kinds == WORD)
        is_literal = 3 * (cumulative_words[width:] - cumulative_words[:-width]) < width
        literal_hashes = arrays.window_hashes(self.values, width)
        return np.where(
            is_literal, literal_hashes, arrays.window_hashes(self.tokens, width)
        )

    def windows(
        self, width: int, hashes: np.ndarray, mask: np.ndarray
    ) -> pa.RecordBatch:
        """Return the windows selected by ``mask`` that do not cross a text boundary."""
        starts = np.flatnonzero(mask)
        token_indices = starts[:, None] + np.arange(width)
        is_valid = self.text[starts] == self.text[starts + width - 1]
        if self.with_names:
            is_valid &= (self.kinds[token_indices] == NAME).any(axis=1)
        starts = starts[is_valid]
        token_indices = token_indices[is_valid]

        is_slot = self.kinds[token_indices] != WORD
        text_indices = self.text[starts]
        slots = [
            self.kinds[token_indices[is_slot]],
            self.values[token_indices[is_slot]].view(np.int64),
        ]
        text_start = arrays.run_offsets(self.n_words)[text_indices]
        return pa.record_batch(
            {
                "key": self.keys.take(text_indices),
                "n_tokens": self.n_words[text_indices],
                "start": self.places[self.first[starts]] - self.places[text_start],
                "width": np.full(len(starts), width),
                "window": hashes[starts].view(np.int64),
                "first_word": self.first[starts] - text_start,
                "last_word": self.last[starts + width - 1] - text_start,
                "slots": pa.ListArray.from_arrays(
                    arrays.run_offsets(is_slot.sum(axis=1)).astype(np.int32),
                    pa.StructArray.from_arrays(slots, ["kind", "value"]),
                ),
            }
        )
