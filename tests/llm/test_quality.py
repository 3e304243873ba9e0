"""Tests for line-level cleaning and quality filtering. All low-quality lines are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    make_document_rows,
    documents,
    expected_multiset,
    random_text,
    split_on_whitespace,
)
from tests.support import to_multiset, get_physical_plan, to_sorted_tuples
from watchfloor.llm.quality import clean_lines

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
PARAGRAPH = f"{random_text(1, 30)}. {random_text(2, 30)}."


def base_measures(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é#", "😀", "\n", "\r\n", " ", "<b>"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    texts += [
        "a a a",
        "a a a a",
        f"{random_text(3, 25)} x {random_text(3, 25)} {random_text(4, 49)}",
    ]
    result_df = clean_lines(documents(spark, texts, odd=True)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert to_multiset(result_df) == expected_multiset(
        make_document_rows(texts, odd=True), base_measures
    )


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    noise_lines = [
        "Home | News | Sport | Contact",
        "» Back to top",
        "Copyright © 2020 Example. All rights reserved.",
        "This site uses cookies.",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big*** today.",
        "tags shoes boots sandals",
    ]
    prose_lines = [PARAGRAPH, "", 'She asked: "Is it 5% or less?"', "これは文です。"]
    row = clean_lines(
        documents(
            spark, ["\n".join([*noise_lines[:3], *prose_lines, *noise_lines[3:]])]
        )
    ).first()
    assert row.cleaned_text == "\n".join(prose_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 3)
    assert row.lost_share == pytest.approx(
        len("".join(noise_lines)) / len("".join(noise_lines + prose_lines))
    )
    assert row.kept


def test_rejects_documents_with_excessive_text_loss_or_failed_base_rules(spark):
    navigation_line = " | ".join(random_text(5, 80).split())
    texts = [
        PARAGRAPH,
        f"{PARAGRAPH}\n{navigation_line}",
        "Too short.",
        f"{PARAGRAPH}\n{PARAGRAPH}",
        None,
    ]
    assert to_sorted_tuples(
        clean_lines(documents(spark, texts)), "doc_id", "base_failed", "kept"
    ) == [
        (0, False, True),
        (1, False, False),
        (2, True, False),
        (3, True, False),
        (4, True, False),
    ]


def test_columns_pass_through_without_shuffle_or_python_udf(spark):
    cleaned_df = clean_lines(documents(spark, [], odd=True))
    assert set(to_sorted_tuples(cleaned_df, "row", "words", "`a.b`")) == {
        ("extra",) * 3
    }
    assert (
        cleaned_df.columns.count("kept") == 1
        and dict(cleaned_df.dtypes)["kept"] == "boolean"
    )
    assert not {"Exchange", "BatchEvalPython"} & set(
        get_physical_plan(cleaned_df).split()
    )
    assert clean_lines(documents(spark, [])).count() == 0
