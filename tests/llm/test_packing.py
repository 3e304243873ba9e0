"""Tests for tokenization and sum-of-squares bin packing."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_document_rows, documents, random_text, tokenizer_file
from watchfloor.llm.packing.sequences import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from watchfloor.llm.packing.sum_of_squares import pack_sizes, pack_in_order
from watchfloor.llm.packing.tokens import Encoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    fragments = [
        *" \n\t  \x85\x1c'.7é😀я<",
        "  ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
        "中",
    ]
    encoder = Encoder(tokenizer.to_str())
    for num_texts in (1, 1500, 1500):
        texts = ["".join(rng.choices(fragments, k=n % 15)) for n in range(num_texts)]
        actual = [
            token_ids[start:end].tolist()
            for _, token_ids, bounds in encoder.encode(
                pa.array(["skipped", *texts])[1:]
            )
            for start, end in pairwise(bounds)
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    sizes = random.Random(0).choices(range(1, 13), k=300)
    gaps = {}
    for item_index, (size, assigned_bin, offset) in enumerate(
        zip(sizes, *pack_in_order(sizes, 12))
    ):
        candidates = {
            bin_id: gap - size
            for bin_id, gap in {**gaps, item_index: 12}.items()
            if gap >= size
        }
        min_cost = min(
            sum_of_squares({**gaps, bin_id: remaining})
            for bin_id, remaining in candidates.items()
        )
        gaps[assigned_bin] = candidates[assigned_bin]
        assert (sum_of_squares(gaps), offset) == (
            min_cost,
            12 - size - gaps[assigned_bin],
        )


def test_bin_count_is_near_optimal():
    sizes = np.random.default_rng(0).integers(1, 800, 3000)
    bin_loads = np.bincount(pack_sizes(sizes, 1024)[0], sizes)
    assert bin_loads.max() <= 1024
    assert np.count_nonzero(bin_loads) <= 1.005 * sizes.sum() / 1024


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [random_text(n, n) for n in range(90)] + [
        " a" * count for count in (62, 63, 64, 127)
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts, odd=True), tokenizer_file(), end_id=2, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pool_pieces=40)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64 * 4

    reconstructed = {}
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        token_ids = reconstructed.setdefault((row.doc_id, row.piece_id - row.piece), [])
        assert row.start == len(token_ids) and (row.length == 64 or row.piece == 0)
        token_ids += np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert Counter(
        (doc_id, *token_ids) for (doc_id, _), token_ids in reconstructed.items()
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, _ in make_document_rows(texts, odd=True)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer_file(), end_id=2)
        ).count()
        == 0
    )
