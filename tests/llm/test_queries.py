"""Validate the built-in queries against SQL and Python reference implementations or held-out labels."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quadrel.llm import queries, queries_sql
from quadrel.llm.__main__ import main
from quadrel.llm.license_texts import BASE_PHRASES
from tests.helpers import assert_same_rows
from tests.llm.corpus import components, fingerprint, split_normalised_words


@pytest.fixture(scope="module")
def small(shared_tables):
    return str(shared_tables / "sf0.001")


@pytest.fixture(scope="module")
def labelled(shared_tables):
    return str(shared_tables / "sf0.1")


def read_column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.substring_dedup, queries_sql.SUBSTRING_DEDUP, id="substrings"
        ),
        pytest.param(queries.exact_dedup, queries_sql.EXACT_DEDUP, id="copies"),
        pytest.param(
            queries.benchmark_decontamination,
            queries_sql.BENCHMARK_DECONTAMINATION,
            id="benchmark",
        ),
    ],
)
def test_query_matches_reference_sql(spark, small, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{small}/{name}.parquet"))
        assert_same_rows(query(spark, small), connection.sql(sql).to_arrow_table())


def test_near_duplicates_match_brute_force(spark, small):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_column_by_id(small, "documents", "text").items()
    }
    groups = components(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(n for n, other in fingerprints.items() if other in groups[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, small).drop("kept"), expected)


def test_base_license_phrase_positions_match_brute_force(spark, small):
    expected = []
    for doc_id, text in read_column_by_id(small, "documents", "text").items():
        words = split_normalised_words(text)
        matches = {
            n: label
            for phrase, label in BASE_PHRASES.items()
            for n in range(len(words))
            if words[n : n + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.license_scan(spark, small).drop("labels", "score"), expected
    )


def test_sharding_preserves_text_size_and_checksum(spark, small):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_column_by_id(small, "documents", "text").items()
    }
    results = queries.jump_sharding(spark, small).collect()
    assert_same_rows(
        [row[:3] for row in results],
        [(n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()],
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in results
    )


def test_chats_without_quotes_are_formatted_in_turn_order(spark, small):
    expected = {}
    for row in (
        pq.read_table(f"{small}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected.setdefault(row["conv_id"], []).append(
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        )
    result_df = queries.chat_formatting(spark, small).select("conv_id", "chat")
    assert_same_rows(
        result_df,
        [(conv_id, "".join(messages)) for conv_id, messages in expected.items()],
    )


def test_packed_pieces_match_tokenizer_ids(spark, small):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in read_column_by_id(small, "documents", "text").items()
    }
    sequence_lengths = Counter()
    for piece in queries.cost_balanced_packing(spark, small).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        len(sequence_lengths) == -(-sequence_lengths.total() // 4096)
        and max(sequence_lengths.values()) == 4096
    )


def test_detects_toxicity_in_held_out_documents(spark, labelled):
    labels = read_column_by_id(labelled, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, labelled).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_identifies_language_of_held_out_documents(spark, labelled):
    labels = read_column_by_id(labelled, "documents", "lang")
    predictions = queries.language_identification(spark, labelled).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_cli_writes_all_result_rows(spark, small, tmp_path):
    main(["license_scan", small, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_column_by_id(small, "documents", "text")
    )
