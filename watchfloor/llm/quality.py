"""Line-level quality filtering: drop non-prose lines, then reject documents that lost too much.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.corpus import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from watchfloor.llm.expressions import WORD_PATTERN, find_all, let, total

REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

# Patterns for navigation link labels, matched against a whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:about|contact) us",
    "(?:next|previous)(?: page| post)?",
    "(?:read|learn|show) more",
    "back to top",
    "skip to (?:main )?content",
)

# Patterns for legal notices, consent banners and page templates, matched anywhere in a line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    r"copyright (?:©|\(c\)|\d{4})",
    "licensed under",
    "spdx-license-identifier",
    "(?:privacy|cookie) policy",
    "terms of (?:use|service)",
    "(?:uses?|use of|accept|accept all) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_NOISE = r"[#*$%&|<>{}^~\\]|[!?](?:(?=[!?])|(?<=[!?]{2}))"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters.

    A line is *navigation* if it is a menu label, or has two or more link separators that are on
    average at most `link_chars` apart. It is *boilerplate* if it contains a boilerplate phrase and
    has at most `notice_chars` characters. It fails the *punctuation* check if it has fewer than one
    sentence terminator per `sentence_chars` characters, or if the fraction of symbols and repeated
    punctuation such as "!!" exceeds `max_noise`.
    """

    link_chars: int = 30
    notice_chars: int = 200
    sentence_chars: int = 1000
    max_noise: float = 0.1
    max_loss: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to `text`, adding the cleaned text, metrics and a `kept` flag.

    Metrics on the original text, with words split on ASCII whitespace: `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words`
    (words in trigrams that occur more than once). `base_failed` flags texts that are too short
    or too repetitive to be worth cleaning.

    From the line rules: `cleaned_text`, `n_<reason>_lines` for each reject reason, and
    `lost_share`, the fraction of characters in removed lines. A row is `kept` unless it is
    `base_failed` or `lost_share` exceeds `rules.max_loss`. Blank lines are never removed.

    Null is treated as empty text, which has all-zero metrics and isn't kept. Each row is evaluated
    independently and in full, regardless of length, id or duplicates. Other columns pass through,
    unless overwritten by an output column of the same name. Empty input returns an empty result.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = nest_input_columns(documents, text=text_or_empty()).withColumns(
        {"words": find_all(text, WORD_PATTERN), "lines": F.split(text, "\n")}
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(lines),
        "n_repeat_words": _count_repeated_words(words),
    }
    with_metrics = tokenized.select(
        "row",
        lines,
        F.transform(lines, lambda line: _get_reject_reason(line, rules)).alias(
            "faults"
        ),
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )

    valid_lines = F.filter(lines, lambda _, i: F.col("faults")[i].isNull())
    retained_ratio = F.try_divide(
        _count_characters(valid_lines), _count_characters(lines)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    rule_results = {
        "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
        **{
            f"n_{reason}_lines": _count_rejected_lines(reason)
            for reason in REJECT_REASONS
        },
        "lost_share": 1 - F.coalesce(retained_ratio, F.lit(1.0)),
        "cleaned_text": F.array_join(valid_lines, "\n"),
    }
    should_keep = ~F.col("base_failed") & (F.col("lost_share") <= rules.max_loss)
    evaluated = with_metrics.withColumns(rule_results).withColumn("kept", should_keep)
    return unnest_input_columns(evaluated, *metrics, *rule_results, "kept")


def _get_reject_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that a line fails, or null for a valid or blank line."""
    length = F.length(line)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    is_menu_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(MENU_LABELS)})[^\w.]*+$")
    is_link_list = count_matches(_MENU_SEPARATOR) >= F.greatest(
        F.lit(2), length / rules.link_chars - 1
    )
    is_boilerplate = (length <= rules.notice_chars) & line.rlike(
        f"(?iu){'|'.join(BOILERPLATE_PHRASES)}"
    )
    lacks_sentences = count_matches(_SENTENCE_END) < length / rules.sentence_chars
    is_noisy = count_matches(_NOISE) > length * rules.max_noise
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu_label | is_link_list, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(lacks_sentences | is_noisy, "punctuation")
    )


def _count_rejected_lines(reason: str) -> Column:
    return F.size(F.filter("faults", lambda line_reason: line_reason == reason)).cast(
        "long"
    )


def _count_characters(lines: Column) -> Column:
    return total(F.transform(lines, lambda line: F.length(line)))


def _count_duplicate_lines(lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    return let(
        non_blank_lines,
        lambda values: F.size(values) - F.size(F.array_distinct(values)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting the trigrams to make duplicates adjacent."""
    n_trigrams = F.size(words) - 2
    fields = ("first", "second", "third")
    trigrams = F.arrays_zip(
        *(
            F.slice(words, start, n_trigrams).alias(field)
            for start, field in enumerate(fields, start=1)
        ),
        F.sequence(F.lit(1), n_trigrams).alias("place"),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current = sorted_trigrams[i]
            previous = sorted_trigrams[i - 1]
            first, second, third = (
                current[field] == previous[field] for field in fields
            )
            return third & second & first

        def get_word_positions(i: Column) -> Column:
            starts = (sorted_trigrams[i]["place"], sorted_trigrams[i - 1]["place"])
            return F.array(*(start + offset for start in starts for offset in range(3)))

        dup_indices = F.filter(F.sequence(F.lit(1), n_trigrams - 1), equals_previous)
        return F.size(
            F.array_distinct(F.flatten(F.transform(dup_indices, get_word_positions)))
        )

    return F.when(
        n_trigrams > 1, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
