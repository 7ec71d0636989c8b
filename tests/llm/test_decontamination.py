from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from quadrel.llm import decontamination
from quadrel.llm.fm_index import FMIndex
from tests.llm.corpus import (
    collect_row_counts,
    covered,
    make_df,
    make_edge_case_rows,
    split_normalised_words,
    generate_text,
)

BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (2, "Short, one!"),
    (2, "語"),
    (3, None),
    (4, "?!"),
    (None, "x y"),
    (5, "a " * 12),
]
BENCHMARK_ITEMS += [(20 + n, generate_text(500 + n, 14, 2)) for n in range(6)]
ROWS = [
    (1, f"before {BENCHMARK_TEXT.upper().replace(' ', ', ')} after"),
    (2, " ".join(BENCHMARK_TEXT.split()[:9])),
    (3, " ".join(BENCHMARK_TEXT.split()[9:19])),
    (4, "a short one, and a SHORT-ONE short"),
    (5, "one " + "a " * 50),
    *((100 + n, generate_text(n, 200, 2)) for n in range(20)),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_normalised_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = split_normalised_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(matched_item_ids))


@hypothesis_settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=90), min_size=1, max_size=4),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locate_matches_brute_force(texts, phrase, sample_every):
    texts = [*texts, texts[0], [1, 2, 3]]
    index = FMIndex.build(
        np.array(sum(texts, []), np.int32),
        np.array([len(text) for text in texts]),
        sample_every,
    )
    (low,), (high,) = index.search(
        np.array(phrase), np.array([len(phrase)]), np.array([len(phrase)])
    )
    positions = (
        (n, start) for n, text in enumerate(texts) for start in range(len(text))
    )
    expected = [
        (n, start)
        for n, start in positions
        if texts[n][start : start + len(phrase)] == phrase
    ]
    assert sorted(zip(*index.locate(np.arange(low, high)))) == expected


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_bytes"), [(1 << 20, 1 << 20), (150, 1 << 20), (400, 0)]
)
def test_search_matches_brute_force_across_benchmark_block_sizes(
    spark, monkeypatch, block_bytes, broadcast_bytes
):
    monkeypatch.setattr("quadrel.scaling.BROADCAST_BYTES", broadcast_bytes)
    index = decontamination.build_index(
        make_df(spark, ROWS), shard_bytes=3000, sample_every=5
    )
    results = decontamination.search_index(
        index, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_hit, tuple(covered(r.spans)), tuple(r.item_ids))
        for r in results
    )
    assert Counter(actual) == Counter(brute_force_contamination(ROWS, BENCHMARK_ITEMS))


def test_removes_only_contaminated_rows_or_spans(spark):
    clean_rows = [(1, "Clean."), (1, "Clean."), (None, "clean too"), (2, None)]
    docs = make_df(
        spark, [*clean_rows, (1, "Où? A short ONE. Fin"), (None, "short one")]
    )
    filtered_df = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    redacted_df = decontamination.remove_contaminated_spans(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        [*clean_rows, (1, "Où? A . Fin"), (None, "")]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.find_contamination(
            make_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result_df = decontamination.find_contamination(
        make_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert set(collect_row_counts(result_df, "doc_id", "n_words", "n_hit")) == {
        (1, 2, 0),
        (2, 0, 0),
    }
