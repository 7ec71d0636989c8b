import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quadrel.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from quadrel.llm.tokenizing import Encoder
from tests.llm.corpus import (
    collect_row_counts,
    make_df,
    make_edge_case_rows,
    generate_text,
)

END_ID, PAD_ID = 2, 70_000


def get_vocabulary_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer_ids(spark, name):
    fragments = [
        *"aIJs'S.,!?:<|> \n\t\x1c\x00 19éİΣß語😀 K가",
        "'ll",
        "word",
        "...",
    ] * 9
    fragments += ["̌", "̸", "<|endoftext|>", "<|EndOfText|>"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(spark, tokenizer.to_str())
    for batch in (texts[:1500], texts[1500:], [""], ["."]):
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_assigns_document_to_lowest_cost_sequence_instead_of_shortest():
    pieces = place_pieces(
        np.array([6, 4, 3, 2]), 10, AttentionCost(linear=1, quadratic=1)
    )
    assert pieces[:, 3].tolist() == [0, 1, 1, 1]


def test_balances_costs_better_than_sequential_packing():
    sizes = np.random.default_rng(1).integers(1, 1500, 2000)
    cost = AttentionCost(0, 1)
    _, _, lengths, sequence_ids, _ = place_pieces(sizes, 4096, cost).T
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sizes.sum(), 4096))
    sequential_costs = np.bincount(
        boundaries[:-1] // 4096, cost.of(np.diff(boundaries))
    )
    assert sequence_ids.max() + 1 == len(sequential_costs)
    assert (
        np.bincount(sequence_ids, cost.of(lengths)).std() < sequential_costs.std() / 2
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [(n, generate_text(n, n * 3)) for n in range(60)] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    packed_df = pack_documents(
        make_df(spark, rows), get_vocabulary_path(), END_ID, 256, pool_bytes=150_000
    )
    actual, sequences = Counter(), defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            len(sequences[piece.sequence_id]),
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += ids
    assert actual == expected
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= expected.total() / 256 + 3

    for sequence in assemble_sequences(packed_df, PAD_ID, 256).collect():
        ids = sequences.pop(sequence.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else 256 - len(ids)
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [PAD_ID] * padding
    assert not sequences


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = make_df(spark, [(n, "same length") for n in range(40)])
    packed_dfs = [
        pack_documents(
            docs.repartition(n), get_vocabulary_path(), END_ID, 8, pool_bytes=900
        )
        for n in (1, 3)
    ]
    assert collect_row_counts(
        packed_dfs[0], "doc_id", "sequence_id", "offset"
    ) == collect_row_counts(packed_dfs[1], "doc_id", "sequence_id", "offset")


def test_handles_empty_input(spark):
    assert (
        pack_documents(make_df(spark, []), get_vocabulary_path(), END_ID).count() == 0
    )
