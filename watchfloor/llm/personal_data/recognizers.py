"""Detect PII with regexes: four rule-based kinds, plus candidates that depend on context.

A mention is a struct of `start` and `end` (code points, end exclusive), `kind`, `value`, and the
context immediately `before` and `after` it. The patterns use possessive quantifiers and start only
at token boundaries, so very long words or numbers match in linear time without a stack overflow.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.llm.expressions import find_all, let, prefix_scan, total

# Kind assigned to candidates that can only be classified as PII from their context.
CONTEXTUAL_KIND = "identifier"

_CONTEXT_CHARS = 64
_MIN_CANDIDATE_CHARS = 6

# Candidate formats: obfuscated email addresses, grouped digits, and words with a digit or @.
_CANDIDATE_PATTERNS = (
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    r"\(?\d++(?:[ ().-]{1,2}\d++)++(?![\w@])",
    r"(?=[\p{L}_.+/-]*+[\d@])@?\w(?:[.@+/-]?\w)++",
)
_CANDIDATE_REGEX = rf"(?U)(?<![\w@.+/-])(?:{'|'.join(_CANDIDATE_PATTERNS)})"
_CANDIDATE_HINT = r"[0-9@\[(]"


class _Recognizer(NamedTuple):
    """A PII rule: `hint` is a cheap prefilter with no false negatives; `valid` checks a match."""

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    octets = F.split(address, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        term = digit.cast("int") * (1 + i % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    def is_valid(digits: Column) -> Column:
        checksum = total(F.transform(find_all(F.reverse(digits), "."), luhn_term))
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


_RECOGNIZERS = (
    _Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    _Recognizer("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    _Recognizer("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _Recognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

RULE_BASED_KINDS = tuple(recognizer.kind for recognizer in _RECOGNIZERS)


def find_rule_based_mentions(text: Column) -> Column:
    """Return email, IPv4, card and phone mentions, ordered by kind as listed and then by start.

    Each recognizer takes its leftmost non-overlapping matches and drops the invalid ones. Mentions
    of different kinds may overlap.
    """

    def find_valid_mentions(recognizer: _Recognizer) -> Column:
        mentions = _extract_mentions(
            text, recognizer.kind, recognizer.hint, recognizer.pattern
        )
        return F.filter(mentions, lambda mention: recognizer.valid(mention["value"]))

    return F.concat(*map(find_valid_mentions, _RECOGNIZERS))


def find_all_mentions(text: Column) -> Column:
    """Return rule-based mentions and `CONTEXTUAL_KIND` candidates that don't overlap them."""
    candidates = F.filter(
        _extract_mentions(text, CONTEXTUAL_KIND, _CANDIDATE_HINT, _CANDIDATE_REGEX),
        lambda mention: F.length(mention["value"]) >= _MIN_CANDIDATE_CHARS,
    )

    def drop_overlaps(mentions: Column, max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(mentions, i + 1)["start"], mention["end"])
            is_disjoint = (max_ends[i] <= mention["start"]) & (
                mention["end"] <= next_start
            )
            return (mention["kind"] != CONTEXTUAL_KIND) | is_disjoint

        return F.filter(mentions, should_keep)

    return with_sorted_spans(
        F.concat(find_rule_based_mentions(text), candidates), drop_overlaps
    )


def with_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort the spans by start and return `func(sorted_spans, max_ends)`.

    `max_ends[i]` is the largest end offset among the first i sorted spans.
    """

    def with_max_ends(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), with_max_ends)


def _extract_mentions(text: Column, kind: str, prefilter: str, pattern: str) -> Column:
    """Return a mention per match, with offsets from the cumulative lengths of gaps and matches."""

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = F.slice(
            prefix_scan(strides, lambda acc, stride: acc + stride), 2, F.size(matches)
        )
        return F.transform(ends, build_mention)

    def locate_matches(matches: Column) -> Column:
        mentions = let(
            F.split(text, pattern), lambda gaps: build_mentions(matches, gaps)
        )
        return F.when(F.size(matches) > 0, mentions)

    return F.coalesce(
        F.when(text.rlike(prefilter), let(find_all(text, pattern), locate_matches)),
        F.array(),
    )
