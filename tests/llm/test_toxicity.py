"""Tests for text deobfuscation and toxicity scoring. All texts, including insults, are synthetic."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_document_rows, documents, with_conflicting_columns
from tests.support import create_df, get_physical_plan, to_sorted_tuples
from watchfloor.llm.toxicity import character_model, lattice, scoring
from watchfloor.llm.toxicity.character_model import (
    to_code_points,
    encode_ngrams,
    train_character_model,
)
from watchfloor.llm.toxicity.scoring import (
    drop_toxic,
    restored_text,
    toxicity_score,
    train_toxicity,
)

BENIGN_WORDS = "you are a an i the good little book letter in room is it studio idea more on so".split()
TOXIC_WORDS = ["idiot", "stupid", "moron", "worthless"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(BENIGN_WORDS, k=30) + rng.choices(TOXIC_WORDS, k=n % 4 == 0)
        )
        + "."
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [
        (0, 1),
        (4, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5000, 1),
        (9000, 0),
        (9005, 0),
    ]
    return train_toxicity(
        documents(spark, texts, odd=True),
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
    )


@pytest.mark.parametrize(
    "written, restored",
    [
        ("You are an 1D10T!", "you are an idiot!"),
        ("$tup!d m0r0n, worthle$$", "stupid moron, worthless"),
        ("so s t u p i d.", "so stupid."),
        ("y o u a r e a m o r o n", "you are a moron"),
        ("you id iot, so stu pid a mo r on", "you idiot, so stupid a moron"),
        (
            "an i diot is wor th less, 5tu p1d idio t",
            "an idiot is worthless, stupid idiot",
        ),
        ("more on it in a room", "more on it in a room"),
        ("i.d.i.o.t m-o-r-0-n stu_pid", "idiot moron stupid"),
        ("stuuuupid idiooottt goooood", "stupid idiot good"),
        ("id*ot st*p1d m*r*n i*d*i*o*t", "idiot stupid moron idiot"),
        ("\u0456di\u043et M\u039fR\u041eN stu\u0440\u03b9d", "idiot moron stupid"),
        ("ＩＤＩＯＴ 𝐌𝐨𝐫𝟎𝐧 ⓢⓣⓤⓟⓘⓓ id\u200biot", "idiot moron stupid idiot"),
        (
            "хорошо και 日本語 *good* **book** 2*3",
            "хорошо και 日本語 *good* **book** 2*3",
        ),
        (
            "A good  little\nbook in room 101 (2024)!!",
            "a good little book in room 101 (2024)!!",
        ),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, restored):
    assert lattice.restore(pa.array([written]), model.spelling).to_pylist() == [
        restored
    ]


def test_spaced_letters_are_not_merged_across_texts(model):
    texts = ["the i d", "i o", "", "t book"]
    assert lattice.restore(pa.array(texts), model.spelling).to_pylist() == texts


def test_fragments_are_not_merged_across_texts_or_punctuation(model):
    texts = ["iot the id", "iot stu", "", "pid stu, pid id"]
    assert lattice.restore(pa.array(texts), model.spelling).to_pylist() == texts


def test_decoder_finds_minimum_cost_path(model):
    rng = random.Random(1)
    words = ["".join(rng.choices("idoot10$.", k=5)) for _ in range(40)]
    words += ["".join(rng.choices("idot1*\u043e\u03bd", k=5)) for _ in range(40)]
    for word, decoded in zip(
        words, lattice.restore(pa.array(words), model.spelling).to_pylist()
    ):
        candidates, costs = lattice.build_lattice(*to_code_points(pa.array([word])))
        positions, min_costs = np.arange(len(costs)), {}
        for path in product(*(np.flatnonzero(np.isfinite(row)) for row in costs)):
            code_points = candidates[positions, path][candidates[positions, path] >= 0]
            path_cost = (
                costs[positions, path].sum()
                + model.spelling.cost(encode_ngrams(code_points)).sum()
            )
            text = "".join(map(chr, code_points[:-1]))
            min_costs[text] = min(path_cost, min_costs.get(text, np.inf))
        assert min_costs[decoded] == pytest.approx(min(min_costs.values()))


def test_toxicity_score_is_robust_to_obfuscation_and_text_length(spark, model):
    toxic_texts = [
        "you idiot",
        "you 1d10t",
        "you i d i o t",
        "you idiiiot",
        "book " * 50_000 + "idiot",
    ]
    docs_df = documents(spark, [*toxic_texts, "a studio idea", "more on it"])
    scores = [
        score
        for _, score in to_sorted_tuples(
            docs_df.select("doc_id", toxicity_score(model))
        )
    ]
    assert scores[:5] == pytest.approx([scores[0]] * 5, abs=0.01)
    assert scores[0] > 0.9 > 0.1 > max(scores[5:])


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = documents(spark, ["m0r0n"], odd=True)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs_df.filter("doc_id IS DISTINCT FROM 0")
    )
    blank_df = docs_df.filter("doc_id BETWEEN 9000 AND 9002")
    scored_df = blank_df.select(restored_text(model.spelling), toxicity_score(model))
    [(text, score)] = set(to_sorted_tuples(scored_df))
    assert text == "" and 0 < score < 0.1


@pytest.mark.parametrize("texts", [[], ["idiot"]])
def test_model_trained_without_labels_drops_no_rows(spark, texts):
    docs_df = documents(spark, texts)
    model = train_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, []))
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == make_document_rows(texts)


def random_words(rng, count):
    return ["".join(rng.sample(ascii_lowercase, 8)) for _ in range(count)]


def train_classifier(spark, toxic_texts, benign_texts, **kwargs):
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + benign_texts))
    ]
    docs_df = documents(spark, toxic_texts + benign_texts)
    return train_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), **kwargs
    ).classifier


def test_heavily_duplicated_toxic_text_counts_once_in_training(spark):
    rng = random.Random(2)
    benign_texts = [" ".join(rng.choices(BENIGN_WORDS, k=30)) for _ in range(400)]
    toxic_texts = [f"{benign_texts.pop()} {insult}" for insult in TOXIC_WORDS * 15]
    repeated_text = " ".join([*random_words(rng, 300), "idiot"])
    duplicates = [repeated_text] * 100 + [
        f"{repeated_text} {word}" for word in random_words(rng, 100)
    ]
    classifier = train_classifier(
        spark, toxic_texts + duplicates, benign_texts, rows_per_label=100
    )
    assert min(classifier.score(pa.array(TOXIC_WORDS))) > 0.5
    assert classifier.score(pa.array([repeated_text.removesuffix("idiot")]))[0] < 0.5


def test_classifier_learns_large_toxic_vocabulary(spark):
    rng = random.Random(3)
    insults = random_words(rng, 1200)
    benign_texts = [" ".join(rng.choices(BENIGN_WORDS, k=8)) for _ in range(18_000)]
    toxic_texts = [f"{benign_texts.pop()} {insult}" for insult in insults * 5]
    classifier = train_classifier(spark, toxic_texts, benign_texts)
    assert min(classifier.score(pa.array(insults))) > max(
        classifier.score(pa.array(BENIGN_WORDS))
    )


def test_large_cjk_corpus_does_not_inflate_unseen_ngram_counts(spark):
    ideographs = np.random.default_rng(0).integers(
        0x4E00, 0x5600, (200_000, 6), dtype=np.int32
    )
    texts = [" ".join(words) for words in ideographs.view("<U6").reshape(20, -1)]
    char_model = train_character_model(documents(spark, texts))
    code_points, bounds = to_code_points(pa.array(random_words(random.Random(4), 200)))
    last_ngrams = encode_ngrams(code_points)[bounds[1:] - 2]
    assert len(set(char_model.cost(last_ngrams))) == 1


def test_tasks_emit_only_full_ngrams_and_lower_order_counts_are_correct(spark):
    [partial_counts] = character_model._count_ngrams(
        [pa.record_batch({"text": ["book book"]})]
    )
    assert partial_counts["count"].to_pylist() == [2] * len("book ")
    char_model = train_character_model(
        documents(spark, ["book", None, "", "good book", (0, "book", None)])
    )
    unigrams = np.array([ord(letter) for letter in "bogz"])
    assert char_model.count(unigrams).tolist() == [3, 8, 1, 0]


def test_join_labels_avoids_shuffle_for_unique_ids(spark):
    labels_df = create_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)])
    labelled_df = scoring._join_labels(
        documents(spark, ["book", "idiot", "room"]), labels_df
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(labelled_df)
    assert to_sorted_tuples(labelled_df) == [(0, "book", 0), (1, "idiot", 1)]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_join_labels_keeps_max_text_and_label_per_id(request, session):
    spark = request.getfixturevalue(session)
    texts = [
        "book",
        None,
        "room",
        "idea",
        (0, "idiot", None),
        (2, "room", None),
        (None, "a", None),
    ]
    labels = [
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, None),
        (3, 7),
        (None, 1),
        (50, 1),
    ]
    labelled_df = scoring._join_labels(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert to_sorted_tuples(labelled_df) == [
        (0, "idiot", 1),
        (1, "", 0),
        (2, "room", 0),
    ]
