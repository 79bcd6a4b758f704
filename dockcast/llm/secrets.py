"""Secret scanning with built-in Spark functions only.

Three regex patterns match well-known credential formats. Other secrets are detected by entropy: a
window slides over each long run of one character class, and the run is reported if any window's
Shannon entropy reaches that class's threshold, unless the run matches the allow-list. Path segments
are checked individually, so an allow-listed segment neither hides an adjacent key nor is included
in its span. Everything is a column expression, so scanning requires no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from dockcast.llm.corpus import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule that reports capture ``group`` if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule for runs of characters from ``alphabet``.

    A run is flagged if any ``window`` consecutive characters reach ``threshold`` bits each.
    """

    kind: str
    alphabet: str
    window: int
    threshold: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretPattern("hex", "[0-9a-f]{32,}", min_length=32),
)

# Standard and URL-safe alphabets. Paths can mix punctuation from both, but keys do not.
_BASE64_ALPHABETS = [
    string.ascii_letters + string.digits + symbols for symbols in ("+/", "_-")
]

# Each threshold is slightly below the entropy of a window of uniformly random characters.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, threshold=3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    *[
        CharacterClass("entropy_base64", alphabet, 24, 4.0)
        for alphabet in _BASE64_ALPHABETS
    ],
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 20, 3.5),
    *[
        CharacterClass("entropy_base64_short", alphabet, 16, 3.4)
        for alphabet in _BASE64_ALPHABETS
    ],
)

# Shorter path segments are not checked individually, since slashes inside a key also produce them.
MIN_SEGMENT = 7

# A pronounceable word (an early vowel, no five consecutive consonants) or a common two-letter word.
_WORD = (
    r"(?=[A-Za-z]{0,3}[aeiouy]|[AEIOU])(?![A-Za-z]?[a-z]*[b-df-hj-np-tv-xz]{5})[A-Za-z][a-z]{2,}+"
    r"|(?:As|At|By|Id|In|Is|Of|On|Or|To)(?![a-z])"
)
_WORDS = rf"(?:(?:{_WORD}|[/_-])[0-9]*+)*+"

# Common false positives: numbers, words, paths, identifiers, UUIDs, integrity hashes, placeholders.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^[a-z+/_-]+$",
    r"^[A-Z+/_-]+$",
    # Lower-case strings with several digit groups and no separators are keys, not identifiers.
    r"^(?!(?:[a-z]*+[0-9]++){2}[a-z0-9]*+$)[+/_-]*+(?:[A-Z]?[a-z]{2,}+[0-9+/_-]*+)++$",
    # A short identifier with one acronym.
    r"^(?!.{24})(?:[a-z]{3,}+)?(?:[A-Z][a-z]{2,}+)*+[A-Z]{2,5}(?:[A-Z][a-z]{2,}+)*+$",
    # Words with at most one acronym or abbreviation among them.
    rf"^(?=.*[A-Z+/_-]){_WORDS}(?:(?:[A-Z]{{1,6}}|[A-Za-z][a-z]?)[0-9]*+{_WORDS})?$",
    # A title or a path of three or more parts, each an acronym or a name.
    r"^(?=(?:[^/_-]*+[/_-]){2})"
    r"(?:(?:[A-Z]++(?![a-z])|[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+)?[0-9]*+(?:[/_-]|$))++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i)example|placeholder|abcdefgh|123456789",
)


def secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return secret spans as an array of ``(kind, start, end)``, in code points, end exclusive.

    Spans are sorted by start, then by the declaration order of their kinds. ``PATTERNS`` matches
    are always reported. A high-entropy run is reported unless it contains an ``allow_list`` match
    or is covered by another span. Null or empty text has no spans.

    An assignment's span covers only the value. With ``whole_matches`` it starts at the key name.
    """
    kinds = array(*[lit(rule.kind) for rule in (*PATTERNS, *classes)])

    def find_all_spans(full_text: Column) -> Column:
        pattern_matches = [
            _find_pattern_matches(full_text, pattern, whole_matches)
            for pattern in PATTERNS
        ]
        pattern_spans = [
            _to_sortable_spans(matches, rank)
            for rank, matches in enumerate(pattern_matches)
        ]
        return concat(
            *pattern_spans,
            *(
                [_find_high_entropy_spans(full_text, classes, allow_list)]
                if classes
                else []
            ),
        )

    def drop_covered_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span.rank < len(PATTERNS))
                | (span.end > _before(max_ends, i)),
            )

        return _let(_prefix_scan(spans.end, greatest), filter_spans)

    filtered_spans = _let(
        sort_array(_let(text_or_empty(text), find_all_spans)), drop_covered_spans
    )
    sorted_spans = sort_array(
        transform(filtered_spans, lambda span: span.dropFields("longest_first"))
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def scan_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``secret_spans``) for each row.

    Null ids and duplicate rows are scanned normally, extra columns are ignored, and empty input
    yields empty output. Text is never truncated.
    """
    spans = secret_spans("text", allow_list=allow_list, whole_matches=whole_matches)
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns of ``docs``.

    Overlapping spans share one mask. Null text and text without secrets are left unchanged.
    """
    text = col("text")

    def mask_spans(spans: Column) -> Column:
        def build_redacted_text(max_ends: Column) -> Column:
            def build_chunk(span: Column, i: Column) -> Column:
                prev_end = _before(max_ends, i)
                chunk = concat(
                    substring(text, prev_end + 1, span.start - prev_end), lit(mask)
                )
                return when(span.start >= prev_end, chunk)

            suffix = substr(text, element_at(max_ends, -1) + 1)
            return concat_ws("", transform(spans, build_chunk), suffix)

        redacted = _let(_prefix_scan(spans.end, greatest), build_redacted_text)
        return when(size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", _let(secret_spans(text, allow_list=allow_list), mask_spans)
    )


def peak_entropy(
    run: Column, character_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return a run's maximum window entropy in bits per character, stopping early at ``enough``.

    A window of w characters with counts c has entropy log2(w) - sum(c log2 c) / w. Sliding by one
    changes only the counts of the incoming and outgoing characters, so the aggregation updates
    those two terms of the sum, and its cost is independent of the alphabet size.
    """
    window = character_class.window
    early_stop_total = (math.log2(window) - enough) * window
    # Precompute the change in the sum when a count is incremented from 0, 1, 2 and so on.
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = lit([after - before for before, after in pairwise(terms)])

    def make_state(total: Column, min_total: Column) -> Column:
        return struct(total.alias("total"), min_total.alias("least"))

    def compute_min_total(data: Column) -> Column:
        def slide_window(acc: Column, end: Column) -> Column:
            def get_delta(position: Column) -> Column:
                start = greatest(end - window + 1, lit(1))
                overlap = substr(data, start, end - start).cast("string")
                other_chars = replace(
                    overlap, substr(data, position, lit(1)).cast("string")
                )
                return deltas[end - start - octet_length(other_chars)]

            def update_state(total: Column) -> Column:
                min_total = when(end > window, least(acc.least, total)).otherwise(total)
                return make_state(total, min_total)

            total = (
                acc.total
                + get_delta(end)
                - when(end > window, get_delta(end - window)).otherwise(0)
            )
            threshold_reached = (end > window) & (acc.least <= early_stop_total)
            return when(threshold_reached, acc).otherwise(_let(total, update_state))

        ends = sequence(lit(1), length(data))
        return aggregate(ends, make_state(lit(0.0), lit(0.0)), slide_window).least

    # Binary values slice in constant time, unlike strings. This is safe as the alphabets are ASCII.
    return math.log2(window) - _let(run.cast("binary"), compute_min_total) / window


def _find_pattern_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return regexp_extract(match.value, pattern.regex, pattern.group)

    matches = _find_matches_with_offsets(text, pattern.regex)
    valid_matches = F.filter(
        matches, lambda match: length(extract_secret(match)) >= pattern.min_length
    )
    return (
        valid_matches
        if whole_matches
        else transform(valid_matches, lambda m: m.withField("value", extract_secret(m)))
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Find high-entropy runs for all classes, scanning the text once with the combined alphabet."""
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
    full_match_regex = "|".join(
        f"^(?=.{{{rule.min_length}}})(?:{rule.regex})$"
        for rule in PATTERNS
        if not rule.group
    )

    def find_runs(source: Column, alphabet: str, min_length: int) -> Column:
        return _find_matches_with_offsets(
            source, f"[{re.escape(alphabet)}]{{{min_length},}}"
        )

    def mask_if_allowed(segment: Column) -> Column:
        is_allowed = (length(segment) >= MIN_SEGMENT) & segment.rlike(allow_regex)
        return when(is_allowed, repeat(lit(" "), length(segment))).otherwise(segment)

    def find_high_entropy_runs(source: Column, rule: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            entropy = peak_entropy(run.value, rule, enough=rule.threshold)
            return ~run.value.rlike(allow_regex) & (entropy >= rule.threshold - 1e-9)

        return F.filter(find_runs(source, rule.alphabet, rule.window), is_secret)

    def scan_candidate(candidate: Column) -> Column:
        offset = candidate.end - octet_length(candidate.value)
        masked = array_join(
            transform(split(candidate.value, "/"), mask_if_allowed), "/"
        )

        def scan_all_classes(source: Column) -> Column:
            ranked_runs = enumerate(
                (find_high_entropy_runs(source, rule) for rule in classes),
                start=len(PATTERNS),
            )
            return concat(
                *[
                    _to_sortable_spans(matches, rank, offset)
                    for rank, matches in ranked_runs
                ]
            )

        return _let(regexp_replace(masked, "(?<= )/|/(?= )", " "), scan_all_classes)

    combined_alphabet = "".join(
        sorted({char for rule in classes for char in rule.alphabet})
    )
    candidates = find_runs(
        text, combined_alphabet, min(rule.window for rule in classes)
    )
    # Skip candidates that a pattern already matches in full.
    unmatched = F.filter(
        candidates, lambda candidate: ~candidate.value.rlike(full_match_regex)
    )
    return flatten(transform(unmatched, scan_candidate))


def _find_matches_with_offsets(text: Column, regex: str) -> Column:
    """Return ``(value, end)`` for each leftmost non-overlapping match.

    Spark does not return match offsets, so they are computed as a running sum of match and gap
    lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        increments = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        ends = _let(increments, lambda lengths: _prefix_scan(lengths, operator.add))
        matches = zip_with(
            values, ends, lambda v, e: struct(v.alias("value"), e.alias("end"))
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _to_sortable_spans(matches: Column, rank: int, offset: Column | int = 0) -> Column:
    """Convert matches to span structs, each of which sorts before any span it covers."""
    return transform(
        matches,
        lambda match: struct(
            (offset + match.end - length(match.value)).alias("start"),
            (-match.end - offset).alias("longest_first"),
            lit(rank).alias("rank"),
            (offset + match.end).alias("end"),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative numbers in log2(n) stride-doubling passes."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda total, i: combine(total, _before(acc, i - stride + 1))
        )

    last_step = log2(greatest(size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), last_step), values, apply_step)


def _before(values: Column, index: Column) -> Column:
    return coalesce(get(values, index - 1), lit(0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` refer to it."""
    return transform(array(value), body)[0]
