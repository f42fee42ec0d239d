"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes
and keywords. A small parser for each PII kind then expands its anchor to the boundaries of an
identifier and validates it. Within a kind, candidates are matched left to right and never overlap,
and any that fail validation are discarded entirely. Spans of different kinds may overlap.

| Kind | Matches |
| --- | --- |
| email | A local part, an at-sign and a domain of two or more labels |
| ip | Four dot-separated octets of at most 255 |
| card | 12 to 19 digits, with single spaces or hyphens, that pass the Luhn check |
| phone | A plus sign and 9 to 15 digits, with spaces, parentheses, dots or hyphens |
| masked_email | An email address obfuscated with "[at]" or "(at)" |
| credentials | A username and password between a URL's scheme and its host |
| local_phone | 7 to 15 digits after "tel:", "phone" or "fax" |
| iban | A country code and an account number with valid check digits |
| account | An identifier with six or more digits after a keyword such as "account no." or "SSN" |
| secret | A long value containing a digit, assigned to a token, key or password |
| address | A house number, capitalized names and a suffix such as "Street" |

Texts are not truncated, and null is treated as empty. Offsets are in code points, with exclusive
ends. Rows are processed independently, so duplicates are preserved and no other column is read.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.words import decode_strings

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Candidate(NamedTuple):
    """A span expanded from an anchor. Anchors of the same kind before its end are skipped."""

    start: int
    end: int
    is_valid: bool = True


# Takes the text, the anchor's start (``at``) and end (``after``), and the end of the previous
# candidate of the same kind (``floor``).
Parser = Callable[[str, int, int, int], Candidate | None]

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"([^\s/@:]++:[^\s/@]++)@")
_LOCAL_PHONE = re.compile(r"[.:]? ?(\(?[0-9][ ().0-9-]+[0-9])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT = re.compile(
    r"(?: (?i:no|nr|number|id))?[.:#= ]{1,4}([A-Z]{0,3}[0-9](?:[ -]?[0-9])++)"
)
_SECRET = re.compile(r"""["']? ?[:=] ?["']?([^\s"',;]{8,})""")
_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}"
    r"(?:Street|Road|Avenue|Lane|Drive|Boulevard|Court|Square|Rd|Ave|Blvd)\b"
)


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _find_local_part_start(text: str, end: int, floor: int) -> int:
    while end > floor and text[end - 1] in _LOCAL_PART_CHARS:
        end -= 1
    return end


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    start = _find_local_part_start(text, at, floor)
    domain = _DOMAIN.match(text, after)
    return Candidate(start, domain.end()) if domain and start < at else None


def _parse_obfuscated_email(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    at -= text[at - 1 : at] == " "
    start = _find_local_part_start(text, at, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    return Candidate(start, domain.end()) if domain and start < at else None


def _parse_ip(text: str, at: int, after: int, floor: int) -> Candidate:
    if not (match := _DOTTED_QUAD.match(text, at)):
        return Candidate(at, _DIGITS.match(text, at).end(), False)
    octets = [octet.lstrip("0").rjust(3, "0") for octet in match[0].split(".")]
    return Candidate(
        at, match.end(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> Candidate | None:
    if not (match := _DIGIT_GROUPS.match(text, at)):
        return None
    digits = _extract_digits(match[0])
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return Candidate(
        at, match.end(), 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    )


def _parse_phone(text: str, at: int, after: int, floor: int) -> Candidate | None:
    match = _PHONE.match(text, after)
    return match and Candidate(
        at, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(text: str, at: int, after: int, floor: int) -> Candidate | None:
    match = at - 2 >= floor and _IBAN.match(text, at - 2)
    raw_iban = match[0] if match else ""
    # A short word or number after the IBAN can match as an extra group.
    while len(compact := raw_iban.replace(" ", "")) >= 15:
        if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return Candidate(at - 2, at - 2 + len(raw_iban))
        raw_iban = raw_iban.rpartition(" ")[0]
    return None


def _parse_address(text: str, at: int, after: int, floor: int) -> Candidate | None:
    match = _STREET.match(text, at)
    return match and Candidate(at, match.end())


def _make_value_parser(
    pattern: re.Pattern, min_digits: int = 0, max_digits: int | None = None
) -> Parser:
    """Build a parser for group 1 of ``pattern`` after an anchor that is not a word's suffix."""

    def parse(text: str, at: int, after: int, floor: int) -> Candidate | None:
        inside_word = text[at].islower() and text[at - 1 : at].isalpha()
        if inside_word or not (match := pattern.match(text, after)):
            return None
        n_digits = len(_extract_digits(match[1]))
        return Candidate(
            *match.span(1), min_digits <= n_digits <= (max_digits or n_digits)
        )

    return parse


def _case_variants(words: str) -> set[str]:
    return {
        case(word)
        for word in words.split()
        for case in (str.lower, str.title, str.upper)
    }


# Each kind's anchors and parser. Spans with the same start are listed in this order.
PII_KINDS: dict[str, tuple[set[str], Parser]] = {
    "email": ({"@"}, _parse_email),
    "ip": (set(string.digits), _parse_ip),
    "card": (set(string.digits), _parse_card),
    "phone": ({"+"}, _parse_phone),
    "masked_email": (_case_variants("[at] (at)"), _parse_obfuscated_email),
    "credentials": ({"://"}, _make_value_parser(_USER_INFO)),
    "local_phone": (
        _case_variants("tel telephone phone fax"),
        _make_value_parser(_LOCAL_PHONE, 7, 15),
    ),
    "iban": (set(string.digits), _parse_iban),
    "account": (
        _case_variants("account acct routing ssn passport"),
        _make_value_parser(_ACCOUNT, 6),
    ),
    "secret": (
        _case_variants("token secret password passwd api_key apikey"),
        _make_value_parser(_SECRET, 1),
    ),
    "address": (set(string.digits), _parse_address),
}


class PiiScanner:
    """An Aho-Corasick scanner that dispatches each matched anchor to its parsers."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for rank, (kind, (anchors, parser)) in enumerate(PII_KINDS.items()):
            for anchor in anchors:
                _, parsers = self._automaton.get(anchor, (0, ()))
                self._automaton.add_word(
                    anchor, (len(anchor), (*parsers, (rank, kind, parser)))
                )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each PII span, sorted by start and ``PII_KINDS`` order."""
        matches, prev_ends = [], [0] * len(PII_KINDS)
        for last, (length, parsers) in self._automaton.iter(text):
            at = last + 1 - length
            for rank, kind, parser in parsers:
                if at >= prev_ends[rank] and (
                    candidate := parser(text, at, last + 1, prev_ends[rank])
                ):
                    prev_ends[rank] = candidate.end
                    if candidate.is_valid:
                        matches.append((candidate.start, rank, kind, candidate.end))
        return [(kind, start, end) for start, _, kind, end in sorted(matches)]

    def redacted(self, text: str) -> str:
        """Replace each span with "[KIND]". Overlapping spans merge under the first one's kind."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_pii_spans(text: Column) -> Column:
    """Return the PII spans in a text column as an array of (kind, start, end)."""
    return F.arrow_udf(
        _make_batch_function(PiiScanner.spans, _SPANS_ARROW_TYPE), SPANS_TYPE
    )(text)


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII in the ``text`` column with placeholders. Nulls are preserved."""
    redacted = F.arrow_udf(
        _make_batch_function(PiiScanner.redacted, pa.string()), "string"
    )("text")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _make_batch_function(
    method: Callable, dtype: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    def process_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        chunks = (decode_strings(chunk) for _, chunk in arrays.iter_chunks(texts))
        return pa.concat_arrays(
            [pa.array([method(scanner, t) for t in c], dtype) for c in chunks]
        )

    return process_batch
