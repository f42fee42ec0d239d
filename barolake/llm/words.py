"""The characters and words of many texts at once as numpy arrays, for use inside tasks."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barolake.llm import arrays

SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER = range(6)
N_KINDS = 6
_SENTENCE_MARKS = ".,;:!?'\"¿¡…。、，！？"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category == "Nd":
        return DIGIT
    if character.isspace():
        return SPACE
    is_mark = character in _SENTENCE_MARKS or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
    return PUNCTUATION if is_mark else SYMBOL


# By UTF-16 code unit. Letters without case count as lower, and all beyond U+FFFF as symbols.
_CHARACTER_KINDS = np.array(
    [_classify_character(chr(unit)) for unit in range(2**16)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(unit).lower()[0]) for unit in range(2**16)], np.uint16
)


@dataclass(frozen=True)
class Words:
    """Where each word starts and ends, the text that it is in, and its hash in lower case."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


class Characters:
    """Texts laid end to end with a space around each. Null is empty."""

    def __init__(self, texts: Sequence[str | None]):
        encoded = [f" {text or ''}".encode("utf-16-le") for text in texts]
        self.bounds = arrays.run_offsets([len(text) // 2 for text in encoded])
        self.units = np.frombuffer(b"".join([*encoded, b" \0"]), np.uint16)
        positions = self.units.astype(np.intp)
        self.kinds = _CHARACTER_KINDS[positions]
        self._lowered = _LOWERCASE_TABLE[positions]

    def words(self, inside: np.ndarray | None = None) -> Words:
        """The runs of characters that are ``inside`` a word; by default, letters and digits."""
        inside = self.kinds >= DIGIT if inside is None else inside
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        per_text = np.diff(np.searchsorted(starts, self.bounds))
        hashes = arrays.span_hashes(self._lowered.view(np.uint8), 2 * starts, 2 * ends)
        return Words(starts, ends, arrays.run_ids(per_text), hashes, per_text)

    def count(self, kind: int) -> np.ndarray:
        """How many characters of a kind each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(self.kinds == kind), self.bounds))


class WordSet:
    """A few words in a table without collisions, so that testing a hash takes one look-up."""

    def __init__(self, words: Sequence[str]):
        hashes = np.unique(Characters(words).words().hashes)
        size = len(hashes) + 1
        while len(np.unique(hashes % np.uint64(size))) < len(hashes):
            size += size // 16 + 1
        self._table = np.zeros(size, np.uint64)
        self._table[hashes % np.uint64(size)] = hashes

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is that of a listed word."""
        return (
            self._table[(hashes % np.uint64(len(self._table))).view(np.int64)] == hashes
        )


def decode_strings(column: pa.Array) -> list[str]:
    """The texts of a column. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def iter_character_chunks(column: pa.Array) -> Iterator[tuple[int, Characters]]:
    """A text column in pieces of a modest size, each with its first row's number."""
    for first_row, chunk in arrays.iter_chunks(column):
        yield first_row, Characters(decode_strings(chunk))
