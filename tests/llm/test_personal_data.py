"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.support import make_document_rows, documents
from tests.support import to_sorted_tuples
from watchfloor.llm.personal_data.bootstrap import BootstrapSettings
from watchfloor.llm.personal_data.recognizers import find_rule_based_mentions
from watchfloor.llm.personal_data.spans import find_personal_data, redact_spans

CARD = "4111 1111-1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": ("@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        ".",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("", r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_rule_based_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (required_substring, pattern, is_valid) in PII_PATTERNS.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def discovered(spans_df) -> list[tuple]:
    return sorted(
        (row.doc_id, row.text[span.start : span.end])
        for row in spans_df.collect()
        for span in row.spans
        if span.kind == "identifier"
    )


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["a@b.c", "_d", "@", ".", "10.0.0.1", "256", "000"]
    fragments += [CARD, "+1 (555) 010-0199", "😀 ", "-"]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(600)]
    texts += ["a@b.c_d@e.f", "1.2.3.99999999999", " é ".join(["x@y.zz 1.1.1.1"] * 700)]
    rows = find_personal_data(documents(spark, texts, odd=True)).collect()
    assert len(rows) == len(make_document_rows(texts, odd=True))
    for row in rows:
        spans = [tuple(span) for span in row.spans if span.kind != "identifier"]
        assert (spans, row.key) == (expected_rule_based_spans(row.text or ""), "extra")


def test_bootstrap_learns_new_patterns_from_discovered_values(shuffling_spark):
    handles = [f"user_{n}x" for n in range(5)]
    seed_texts = [f"Please reach me: name{n}@example.org anytime." for n in range(14)]
    obfuscated_email = "kim [at] host [dot] org"
    contact_texts = [
        f"Please reach me: {value} anytime." for value in [*handles, obfuscated_email]
    ]
    chat_texts = [f"Chat handle {value}" for value in [*handles, "owl.77"]]
    distractors = [
        f"See the 10.0.0.{n} and the box{' and the lid' * 5}." for n in range(9)
    ]
    distractors += ["Install the v2.31.7 and go.", "Order 2024-000117 has left."]
    docs = documents(
        shuffling_spark, [*contact_texts, *chat_texts, *seed_texts, *distractors]
    )

    expected = [*handles, obfuscated_email, *handles, "owl.77"]
    assert discovered(find_personal_data(docs)) == list(enumerate(expected))
    single_iteration_df = find_personal_data(docs, BootstrapSettings(iterations=1))
    assert discovered(single_iteration_df) == list(enumerate(expected[:-1]))


def test_seed_cue_flags_rare_values_globally_and_common_values_only_in_context(spark):
    texts = ["password=hunter22", "I typed hunter22.", 'API_KEY = "2024-01-01"']
    texts += [
        f"{word} on 2024-01-01 {word}" for word in "one two three four five six".split()
    ]
    assert discovered(find_personal_data(documents(spark, texts))) == [
        (0, "hunter22"),
        (1, "hunter22"),
        (2, "2024-01-01"),
    ]


def test_does_not_learn_patterns_from_duplicate_seeds(spark):
    texts = [*["Ticket a@example.org"] * 20, "Ticket b@example.org", "Ticket AB-123456"]
    assert discovered(find_personal_data(documents(spark, texts))) == []


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"😀 a@b.org,\n{CARD} é", "u@10.0.0.1.", "10.0.0.1", "+1 10.0.0.123 x"]
    texts += ["plain", "", None]
    text_col = F.col("text")
    redacted_df = documents(spark, texts).select(
        "doc_id", redact_spans(text_col, find_rule_based_mentions(text_col))
    )
    assert [text for _, text in to_sorted_tuples(redacted_df)] == [
        "😀 [EMAIL],\n[CARD] é",
        "[EMAIL].",
        "[IP]",
        "[PHONE] x",
        "plain",
        "",
        None,
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
