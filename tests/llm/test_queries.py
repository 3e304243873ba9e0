"""Tests for the built-in corpus queries and the pipeline, run on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, random_text, tokenizer_file
from tests.llm.test_personal_data import expected_rule_based_spans
from tests.llm.test_quality import BASE_COLUMNS, base_measures
from tests.llm.test_warc import payload_length_and_digest
from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    read_table,
    to_sorted_tuples,
)
from watchfloor.llm import queries, sql
from watchfloor.llm.__main__ import main
from watchfloor.llm.corpus import stage


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table(sample_dir, "labels")}


def collect_native_rows(df) -> list:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
    return df.collect()


@pytest.mark.parametrize("name", ["repeated_substrings", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(getattr(sql, name.upper())).to_arrow_table()
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


def test_warc_round_trip_preserves_all_pages(spark, sample_dir):
    result_df = queries.warc_round_trip(spark, sample_dir)
    assert to_sorted_tuples(
        result_df, "page_id", "payload_bytes", "payload_digest"
    ) == sorted(
        (page["page_id"], *payload_length_and_digest(page["html"]))
        for page in read_table(sample_dir, "pages")
    )


def test_nearest_neighbours_meets_recall_target(spark, sample_dir):
    rows = read_table(sample_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    actual = to_sorted_tuples(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_shards_are_balanced_with_contiguous_slots(spark, sample_dir, texts):
    rows = collect_native_rows(queries.slot_shards(spark, sample_dir))
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shards = [[row for row in rows if row.shard == shard] for shard in range(24)]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert max(sizes) < 1.02 * min(sizes)


def test_personal_data_spans_include_rule_based_matches(spark, sample_dir, texts):
    rows = collect_native_rows(queries.personal_data_spans(spark, sample_dir))
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = expected_rule_based_spans(texts[row.doc_id])
        assert row.spans.startswith(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_packed_sequences_match_tokenizer_ids_with_minimal_padding(
    spark, sample_dir, texts
):
    encode = Tokenizer.from_file(tokenizer_file()).encode
    token_ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in queries.packed_sequences(spark, sample_dir).orderBy("offset").collect():
        piece_ids = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.offset) == (
            zlib.crc32(piece_ids),
            sequence_lengths[row.sequence_id],
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 1024


def test_source_mixture_samples_about_one_epoch(spark, sample_dir, texts):
    rows = collect_native_rows(queries.source_mixture(spark, sample_dir))
    assert len(rows) == pytest.approx(len(texts), rel=0.1)
    assert all(row.text == texts[row.doc_id] and row.copy < row.copies for row in rows)


def test_line_quality_agrees_with_quality_labels(spark, sample_dir, texts, labels):
    rows = collect_native_rows(queries.line_quality(spark, sample_dir))
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == base_measures(
            texts[row.doc_id]
        )
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert (
        np.mean([row.kept == labels[row.doc_id]["quality"] for row in eval_rows])
        >= 0.98
    )


def test_cli_writes_query_result(spark, sample_dir, texts, tmp_path):
    main(["line_quality", "--data-dir", sample_dir, "--out-dir", str(tmp_path)], spark)
    assert spark.read.parquet(f"{tmp_path}/line_quality_*").count() == len(texts)


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    # The insults and the email address are synthetic test data.
    input_texts = [
        random_text(1, 100),
        random_text(1, 101),
        "You 1d10t, stupid l o s e r.",
        "Ask kim@example.org.",
    ]
    docs_df = documents(spark, input_texts, odd=True)
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = stage(transform(spark, docs_df, sample_dir))

    def get_texts_after(stage_name: str) -> dict:
        return dict(
            to_sorted_tuples(
                stage_outputs[stage_name].where("doc_id < 9000"), "doc_id", "text"
            )
        )

    assert get_texts_after("toxicity").keys() == {0, 1, 3}
    assert get_texts_after("near_duplicates").keys() == {0, 3}
    assert get_texts_after("personal_data") == {0: input_texts[0], 3: "Ask [EMAIL]."}
    assert set(to_multiset(stage_outputs["mixing"])) <= set(
        to_multiset(stage_outputs["personal_data"])
    )
    assert stage_outputs["mixing"].dtypes == documents(spark, [], odd=True).dtypes
    assert to_sorted_tuples(docs_df.where("piece = 0"), "doc_id") == to_sorted_tuples(
        stage_outputs["mixing"], "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
