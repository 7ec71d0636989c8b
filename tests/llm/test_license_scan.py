from collections import Counter

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from quadrel.llm.license_scan import LicenseTemplate, scan_licenses
from quadrel.llm.license_texts import BASE_PHRASES, NOTICES
from quadrel.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    split_normalised_words,
    generate_text,
)

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SYMBOL_LISTS, max_size=4),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 3),
)
def test_suffix_automaton_finds_all_maximal_matches(texts, stream, min_length):
    expected = []
    for start in range(len(stream)):
        for text_index, text in enumerate(texts):
            for offset in range(len(text)):
                pairs = list(zip(stream[start:], text[offset:]))
                length = next(
                    (n for n, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                if length >= min_length and not (
                    start and offset and stream[start - 1] == text[offset - 1]
                ):
                    expected.append((start, text_index, offset, length))
    assert SuffixAutomaton(texts).maximal_matches(stream, min_length) == expected


def test_finds_all_phrase_occurrences_within_document_boundaries(spark):
    phrases = [*BASE_PHRASES, "w0 w0 w0", "w0 w1 w0 w1", "w1 w0"]
    rows = [
        (
            1,
            "Under the MIT License; under the Apache License, Version 2.0 or CC-BY-NC, cc cc_by\nnc",
        ),
        (2, "released under the"),
        (3, "MIT license, cc by ncx, écc by nc"),
        (4, generate_text(4, 300, 2)),
        (5, generate_text(5, 30_000) + " under the MIT license"),
        *make_edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = split_normalised_words(text)
        matches = [
            (n, p)
            for p in phrases
            for n in range(len(words))
            if words[n : n + p.count(" ") + 1] == p.split()
        ]
        expected[doc_id, len(words), frozenset(matches), float(bool(matches))] += 1
    templates = [
        LicenseTemplate(phrase, "label", phrase, exact=True) for phrase in phrases
    ]
    results = scan_licenses(make_df(spark, rows), templates).collect()
    matches = (
        frozenset((finding.start, finding.template) for finding in row.findings)
        for row in results
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, doc_matches, row.score)
            for row, doc_matches in zip(results, matches)
        )
        == expected
    )


def test_matches_edited_notices_and_distinguishes_similar_licenses(spark):
    # The notices are deliberately altered for this test.
    edited = (
        NOTICES["mit"]
        .replace("any person", "Example Ltd and its staff")
        .replace("merge, publish, ", "")
    )
    scattered = f" {generate_text(1, 60)} ".join(NOTICES["mit"].splitlines())
    texts = {
        "edited": f"{generate_text(2, 7)} {edited} {generate_text(3, 9)}",
        "scattered": scattered,
        "reversed": " ".join(reversed(NOTICES["mit"].splitlines())),
        "two": NOTICES["isc"] + NOTICES["bsd-2-clause"] + NOTICES["isc"],
    } | NOTICES
    scanned_rows = (
        scan_licenses(make_df(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    results = dict(zip(texts, scanned_rows))
    assert all(
        results[label].labels == [label] and results[label].score == 1
        for label in NOTICES
    )
    (edited_finding,) = results["edited"].findings
    assert (edited_finding.label, edited_finding.start, edited_finding.end) == (
        "mit",
        7,
        7 + len(split_normalised_words(edited)),
    )
    assert 0.9 < edited_finding.coverage < 1
    assert results["scattered"].labels == results["reversed"].labels == []
    assert [finding.label for finding in results["two"].findings] == [
        "isc",
        "bsd-2-clause",
        "isc",
    ]


def test_finds_no_licenses_in_edge_cases_or_empty_input(spark):
    assert [
        row.labels
        for row in scan_licenses(make_df(spark, make_edge_case_rows())).collect()
    ] == [[]] * len(make_edge_case_rows())
    assert scan_licenses(make_df(spark, [])).count() == 0
