"""PII detection and redaction using regex matching, validation and context-based scoring."""

import ipaddress
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hazeline.llm.batches import with_computed_columns
from hazeline.llm.frames import as_text

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.35
# Words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build commit invoice isbn order release serial sku tracking version".split()
)

_SPAN_SCHEMA = (
    "pii_spans array<struct<kind: string, start: long, end: long, score: double>>"
)
_WORD_RE = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := _extract_digits(value)
    ) <= max_digits and passes_luhn(digits)


def _is_short_card(value: str) -> bool:
    """Validate a 13-15 digit card number, rejecting one followed directly by a word character.

    The pattern consumes that character so that the digits are not rescanned.
    """
    return value[-1] in "0123456789" and _make_card_validator(13, 15)(value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value))


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one kind of PII.

    A span is a match of ``pattern``, or of its ``value`` group, that passes the ``confirm`` validator. Its
    ``score`` is raised if a ``context`` word is nearby; otherwise it is lowered if a negative context word is.
    ``base`` kinds are reported regardless of score.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool
    base: bool = False
    # Texts that contain none of these characters cannot match and are skipped.
    needs: str = "0123456789"
    # The pattern's leading character class. Trying each run of it only once keeps the search linear.
    opening_run: str = ""
    # Maximum number of trailing words to trim when a greedy match fails validation.
    spare_words: int = 0
    # An RE2 prefilter that every valid match must contain. Only texts in a batch that match it are searched.
    sign: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        if not any(character in text for character in self.needs):
            return
        for match in self._matches(text):
            start, end = match.span("value" if "value" in match.re.groupindex else 0)
            for num_trimmed in range(self.spare_words + 1):
                value = text[start:end].rsplit(" ", num_trimmed)[0]
                if self.confirm(value):
                    yield Span(
                        self.kind,
                        start,
                        start + len(value),
                        self._score(text, start, start + len(value)),
                    )
                    break

    def _matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches."""
        match_re = re.compile(self.pattern)
        search_re = (
            re.compile(f"(?<!{self.opening_run}){self.pattern}")
            if self.opening_run
            else match_re
        )
        position = 0
        while match := match_re.match(text, position) or search_re.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score(self, text: str, start: int, end: int) -> float:
        context_window = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
        nearby_words = set(_WORD_RE.findall(context_window.lower()))
        polarity = (
            1
            if nearby_words.intersection(self.context.split())
            else -1 if nearby_words & NEGATIVE_CONTEXT_WORDS else 0
        )
        return round(min(1.0, max(0.0, self.score + polarity * CONTEXT_WEIGHT)), 2)


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_CARD_PREFILTER_PATTERN = "[0-9](?:[ -]?[0-9]){12}"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip ipv server"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        score=0.85,
        context="contact correo courriel email mail",
        base=True,
        needs="@",
        opening_run="[A-Za-z0-9._%+-]",
        sign=r"@[A-Za-z0-9-]+\.",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
        confirm=_is_ipv4,
        base=True,
        opening_run="[0-9]",
        sign=r"\.[0-9]+\.[0-9]+\.[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
        base=True,
        sign=_CARD_PREFILTER_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        base=True,
        needs="+",
        sign=r"\+[0-9]",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.85,
        context="account bank compte cuenta iban konto",
        confirm=_is_iban,
        spare_words=2,
        sign="[A-Z]{2}[0-9]{2}",
    ),
    Recognizer(
        "short_card",
        r"(?<![\w+])[3-6](?:[ -]?[0-9])++\w?",
        0.4,
        _CARD_CONTEXT_WORDS,
        _is_short_card,
        sign=_CARD_PREFILTER_PATTERN,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        score=0.4,
        context="security social ssn",
        confirm=_is_ssn,
        sign="[ -][0-9]{2}[ -][0-9]{4}",
    ),
    Recognizer(
        "local_phone",
        r"(?<!\w)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.4,
        context=_PHONE_CONTEXT_WORDS,
        sign="[0-9]{3}[ .-][0-9]{4}",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
        confirm=_is_ipv6,
        needs=":",
        sign=":[0-9A-Fa-f]{0,4}:",
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?(?P<value>[A-Za-z0-9_+/-]{12,}+=*)""",
        score=0.3,
        context="apikey credential key passwd password passwort secret token",
        confirm=lambda value: 0 < len(_extract_digits(value)) < len(value),
        needs="=:",
        sign="""[=:] ?["']?[A-Za-z0-9_+/-]{12}""",
    ),
)


def find_spans(
    text: str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in a text, ordered by recognizer and then by position.

    Spans of base kinds are always included and may overlap. Any other span is included if it scores
    at least ``min_score`` and is not contained in a span from an earlier recognizer.
    """
    results: list[Span] = []
    for recognizer in recognizers:
        spans = list(recognizer.spans(text))
        if spans and not recognizer.base:
            prior_intervals = sorted((span.start, span.end) for span in results)
            max_ends = [0, *accumulate((end for _, end in prior_intervals), max)]
            spans = [
                s
                for s in spans
                if s.score >= min_score
                and max_ends[bisect_left(prior_intervals, (s.start + 1,))] < s.end
            ]
        results += spans
    return results


def find_spans_in_batch(
    texts: pa.Array,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[list[Span]]:
    """Apply ``find_spans`` to each text, using a single prefilter pass to skip texts that cannot match."""
    prefilter_pattern = "|".join(f"(?:{recognizer.sign})" for recognizer in recognizers)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    )
    candidate_texts = texts.take(candidate_rows)
    recognizers_by_row = defaultdict(list)
    for recognizer in recognizers:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, recognizer.sign)
        ).to_pylist():
            recognizers_by_row[row].append(recognizer)
    spans_by_row = {
        row: find_spans(texts[row].as_py(), min_score, row_recognizers)
        for row, row_recognizers in recognizers_by_row.items()
    }
    return [spans_by_row.get(row, []) for row in range(len(texts))]


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans are merged into the first."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii_spans``, the result of ``find_spans`` on the full ``text`` of each row.

    Null or empty text has no spans, and duplicate rows each get their own. The search is linear in
    the text length and requires no shuffle.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict:
        return {"pii_spans": find_spans_in_batch(batch["text"], min_score, recognizers)}

    return with_computed_columns(docs, {"text": as_text()}, detect_batch, _SPAN_SCHEMA)


def redact_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii_spans`` as in ``detect_pii``, plus ``redacted_text``, which is empty for null text."""

    def redact_batch(batch: pa.RecordBatch) -> dict:
        spans = find_spans_in_batch(batch["text"], min_score, recognizers)
        redacted_texts = [
            redact(text.as_py(), row_spans) if row_spans else None
            for text, row_spans in zip(batch["text"], spans)
        ]
        return {"pii_spans": spans, "redacted_text": redacted_texts}

    # Only modified texts are serialized back to the JVM.
    redacted_df = with_computed_columns(
        docs, {"text": as_text()}, redact_batch, f"{_SPAN_SCHEMA}, redacted_text string"
    )
    return redacted_df.withColumn("redacted_text", coalesce("redacted_text", as_text()))
