"""Licence detection using a single suffix automaton built from all licence templates.

The automaton's matching statistics give every maximal run of words that a text shares with any template, in one pass
regardless of the number of templates. Long matches that occur in the same order in the text and template are chained,
so a notice is detected even with names filled in or sentences changed. The scan requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quadrel.llm import arrays
from quadrel.llm.documents import map_texts
from quadrel.llm.license_texts import BASE_PHRASES, FURTHER_PHRASES, NOTICES
from quadrel.llm.suffix_automaton import SuffixAutomaton
from quadrel.llm.words import ALPHANUMERIC, Words


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text and its label. `exact` templates must match in full; others allow a chain of partial matches."""

    name: str
    label: str
    text: str
    exact: bool = False


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matches. `min_match` and `max_gap` are in words; chains must reach `min_coverage`."""

    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.6


TEMPLATES = (
    *(
        LicenseTemplate(phrase, label, phrase, exact=True)
        for phrase, label in (BASE_PHRASES | FURTHER_PHRASES).items()
    ),
    *(
        LicenseTemplate(f"{label} notice", label, text)
        for label, text in NOTICES.items()
    ),
)
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Scan for licences and return `doc_id`, `text_hash`, `n_words`, `findings`, `labels` and `score` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A finding is a word span
    `[start, end)` with its `template`, `label` and `coverage`, the fraction of template words matched. Every occurrence
    of an exact template is reported. Overlapping chains are resolved by the highest count of matched minus missing
    words, then by template order. `labels` are distinct and sorted; `score` is the maximum coverage, or 0.

    Null or empty texts have no words or findings. Long texts are scanned in full. Null and duplicate ids pass through,
    rows are scanned independently, other columns are ignored, and empty input returns an empty result.
    """
    findings_ddl = from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString()
    return map_texts(
        docs, _Scanner(templates, config).scan, f"n_words long, findings {findings_ddl}"
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("findings.label")),
            "score": F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)),
        }
    )


class _Chain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


class _Scanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], config: ChainingConfig
    ) -> None:
        words = Words.split(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if not words.counts.all() or config.min_match < 1:
            raise ValueError("Templates and matches need at least one word.")
        symbols, self._vocabulary = words.encode()
        self._templates = tuple(templates)
        self._sizes = words.counts.tolist()
        self._chaining = config
        self._automaton = SuffixAutomaton(
            [symbols[start:end].tolist() for start, end in pairwise(words.text_offsets)]
        )
        self._shortest = min([config.min_match, *self._sizes])

    def scan(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        words = Words.split(texts, ALPHANUMERIC)
        stream, word_indices = self._stream(words)
        matches = np.array(
            self._automaton.maximal_matches(stream.tolist(), self._shortest), np.int64
        ).reshape(-1, 4)
        text_indices = words.text_of(word_indices[matches[:, 0]])
        matches[:, 0] = word_indices[matches[:, 0]] - words.text_offsets[text_indices]
        findings = [[] for _ in range(len(texts))]
        for text_idx, rows in groupby(
            zip(text_indices.tolist(), matches.tolist()), key=lambda row: row[0]
        ):
            findings[text_idx] = sorted(self._findings([match for _, match in rows]))
        return {
            "n_words": words.counts,
            "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
        }

    def _stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the automaton's input symbols and the word index of each.

        Out-of-vocabulary words and text boundaries reset the automaton, so everything between two runs long enough
        to contain a match is collapsed into a single out-of-vocabulary symbol.
        """
        word_ids, vocabulary = words.encode()
        symbols = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        symbols = np.insert(symbols, words.text_offsets, -1)
        resets = np.flatnonzero(symbols < 0)
        long_runs = np.flatnonzero(np.diff(resets) > self._shortest)
        positions = arrays.expand_ranges(
            resets[long_runs], resets[long_runs + 1] - resets[long_runs]
        )
        separator_positions = words.text_offsets + np.arange(len(words.text_offsets))
        return symbols[positions], positions - np.searchsorted(
            separator_positions, positions
        )

    def _findings(
        self, matches: list[list[int]]
    ) -> Iterator[tuple[int, int, str, str, float]]:
        matches_by_template = defaultdict(list)
        for start, template_idx, template_start, length in matches:
            template = self._templates[template_idx]
            size = self._sizes[template_idx]
            if template.exact and length == size:
                yield start, start + length, template.name, template.label, 1.0
            elif not template.exact and length >= min(self._chaining.min_match, size):
                matches_by_template[template_idx].append(
                    (start, template_start, length)
                )
        candidates = [
            (self._sizes[template_idx] - 2 * chain.covered, template_idx, chain)
            for template_idx, template_matches in matches_by_template.items()
            for chain in _find_best_chains(template_matches, self._chaining.max_gap)
            if chain.covered >= self._chaining.min_coverage * self._sizes[template_idx]
        ]
        covered_positions = set()
        for _, template_idx, chain in sorted(candidates):
            if covered_positions.isdisjoint(span := range(chain.start, chain.end)):
                covered_positions.update(span)
                template = self._templates[template_idx]
                yield chain.start, chain.end, template.name, template.label, chain.covered / self._sizes[
                    template_idx
                ]


def _find_best_chains(
    matches: list[tuple[int, int, int]], max_gap: int
) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match, given one template's matches in text order."""
    active_chains: list[_Chain] = []
    for start, template_start, length in matches:
        end = start + length
        template_end = template_start + length
        active_chains = [
            chain for chain in active_chains if start - chain.end <= max_gap
        ]
        best = _Chain(length, start, end, template_end)
        for chain in active_chains:
            gain = min(length, end - chain.end, template_end - chain.template_end)
            if gain > 0 and template_start - chain.template_end <= max_gap:
                best = max(
                    best, _Chain(chain.covered + gain, chain.start, end, template_end)
                )
        active_chains.append(best)
        yield best
