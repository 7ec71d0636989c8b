from collections import Counter

import pytest

from quadrel.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    collect_row_counts,
    split_on_whitespace,
    covered,
    make_df,
    make_edge_case_rows,
    generate_text,
)


def brute_force_substring_dedup(rows, window):
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return result


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_only_full_window_matches_at_every_alignment(spark):
    rows = []
    for pair_index in range(13 * 13):
        for length, first_id in ((20, 4 * pair_index), (19, 4 * pair_index + 2)):
            passage = generate_text(-first_id - 10**6, length, 10**9)
            for doc_id, prefix_length in zip(
                (first_id, first_id + 1), divmod(pair_index, 13)
            ):
                rows.append(
                    (doc_id, f"{generate_text(doc_id, prefix_length, 10**9)} {passage}")
                )
    deduplicated_df = remove_repeated_passages(
        make_df(spark, rows).repartition(3), block_bytes=20_000
    )
    assert collect_row_counts(
        deduplicated_df.filter("n_removed > 0"), "doc_id", "n_removed"
    ) == {(4 * n + 1, 20): 1 for n in range(13 * 13)}


@pytest.mark.parametrize(("window", "min_anchor"), [(20, 8), (9, 3), (2, 8)])
def test_overlapping_periodic_and_edge_case_texts_match_brute_force(
    spark, window, min_anchor
):
    shared_passage = generate_text(1, 60)
    rows = [(100 - n, generate_text(n, 150, 2)) for n in range(40)]
    rows += [
        (
            200 + n,
            f"{generate_text(n + 200, n)} {shared_passage} {generate_text(n + 300, 7)}",
        )
        for n in range(30)
    ]
    rows += [
        (300, "a " * 70),
        (301, "a b c\n" * 30),
        (None, shared_passage),
        (150, shared_passage.upper()),
        *make_edge_case_rows(),
    ]
    results = remove_repeated_passages(
        make_df(spark, rows), window, min_anchor, block_bytes=3000
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, r.text) for r in results
    ) == brute_force_substring_dedup(rows, window)
    assert all(len(covered(row.removed)) == row.n_removed for row in results)


def test_matches_brute_force_with_many_more_blocks_than_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n % 13)} {generate_text(-1 - n % 50, 25)} {generate_text(n + 1000, 10)}",
        )
        for n in range(300)
    ]
    deduplicated_df = remove_repeated_passages(make_df(spark, rows), block_bytes=1)
    assert collect_row_counts(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_substring_dedup(rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_row_counts(
        remove_repeated_passages(make_df(spark, rows)), "n_words", "text"
    ) == Counter([(0, "")] * len(rows))
