"""Recognisers that extract the first person named in a text.

A *recogniser* maps a text column to a column with that person's name as spelt in the text, or null or an empty string
if there is none. As a column expression, it supports both batch and streaming DataFrames. Name lists too large for an
expression use a `NameTable` instead. `with_recognised` accepts either type.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from math import isqrt
from os.path import commonprefix
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.scaling import materialize, measure_size, with_column_evaluated_once

PersonExtractor = Callable[[list[str]], Iterable[str]]

_MAX_NESTING = 32
_SCRIPT_CODE_POINT_GAP = 4096
_BRANCHES_PER_RANGE = 8


@dataclass(frozen=True, eq=False)
class NameTable:
    """A distributed lookup table of distinct names, along with their distinct `lengths`."""

    names: DataFrame
    lengths: list[int]

    def with_first(self, df: DataFrame, output_col: str, text: Column) -> DataFrame:
        """Add a column with the leftmost-longest name match in each row's text, or null if there is none."""
        rows_and_matches = self._rows_and_matches(df, text)
        if df.isStreaming:
            # A streaming aggregation would keep state and delay output. A grouped map runs per micro-batch.
            first_matches = rows_and_matches.groupBy("key").applyInArrow(
                _with_first_match, rows_and_matches.select("row", "name").schema
            )
        else:
            first_match = F.expr(
                "min_by(name, struct(start, -length(name))) FILTER (WHERE start > 0) AS name"
            )
            groups = rows_and_matches.groupBy("key").agg(
                F.collect_list("row").alias("rows"), first_match
            )
            first_matches = groups.selectExpr("explode(rows) AS row", "name")
        return first_matches.select(
            F.col("row").withField(output_col, F.col("name")).alias("row")
        ).select("row.*")

    def _rows_and_matches(self, df: DataFrame, text: Column) -> DataFrame:
        """Return each input `row` with `start` 0 and, under the same `key`, each matched `name` with its 1-based `start`."""
        # Hash the whole row so that reposts of the same text do not skew a single task.
        keyed_rows = with_column_evaluated_once(
            df.select(F.struct("*").alias("row"), text.alias("text")),
            "key",
            F.expr("sha2(to_json(struct(row, text)), 256)"),
        )
        positions = keyed_rows.selectExpr(
            "*", "explode(sequence(0, nvl(length(text), 0))) AS start"
        )
        lookaheads = with_column_evaluated_once(
            positions, "ahead", F.substring("text", "start", max(self.lengths))
        )
        substrings = F.array_distinct(
            F.transform(F.lit(self.lengths), lambda length: F.left("ahead", length))
        )
        # Input rows use their hash as the join key, because null keys would all shuffle to one partition.
        candidates = lookaheads.withColumn(
            "piece",
            F.explode(F.when(F.col("start") > 0, substrings).otherwise(F.array("key"))),
        )
        return (
            candidates.selectExpr(
                "key", "if(start = 0, row, NULL) AS row", "start", "piece"
            )
            .join(self.names, F.col("piece") == F.col("name"), "left")
            .filter("start = 0 OR name IS NOT NULL")
            .drop("piece")
        )


def _with_first_match(found: pa.Table) -> pa.Table:
    rows = found["row"].drop_null()
    matches = found.select(["start", "name"]).filter(pc.greater(found["start"], 0))
    # Matches with the same start are prefixes of the longest one, so descending order puts the longest first.
    names = matches.sort_by([("start", "ascending"), ("name", "descending")])["name"]
    first_match = names[0] if len(names) else pa.scalar(None, names.type)
    return pa.table({"row": rows, "name": pa.repeat(first_match, len(rows))})


Recogniser = Callable[[Column], Column] | NameTable


def with_recognised(
    df: DataFrame, output_col: str, text: Column, recogniser: Recogniser
) -> DataFrame:
    """Add a column with the first person in each row's text, evaluating the recogniser once per row."""
    if isinstance(recogniser, NameTable):
        return recogniser.with_first(df, output_col, text)
    return with_column_evaluated_once(df, output_col, recogniser(text))


def build_name_list_recogniser(names: DataFrame) -> Recogniser:
    """Build a recogniser from a one-column DataFrame of names, using literal leftmost-longest substring matching.

    A list that fits the broadcast budget is compiled into one trie-based regex, which runs in the JVM at a per-text
    cost nearly independent of the list size. A larger list is never collected to the driver: it is joined to all text
    substrings of matching lengths, with the same results. Neither approach checks word boundaries.
    """
    distinct_names = names.toDF("name").filter("name != ''").distinct()
    size, lengths = measure_size(
        distinct_names, F.sort_array(F.collect_set(F.length("name")))
    )
    if not size.allows_broadcast(distinct_names):
        return NameTable(materialize(distinct_names), lengths)
    pattern = _build_name_pattern(sorted(distinct_names.toArrow()["name"].to_pylist()))
    return lambda text: F.regexp_extract(text, pattern, 0)


def _build_name_pattern(names: Sequence[str]) -> str:
    """Build the name regex. A lookahead on a few wide ranges, roughly one per script, skips most positions cheaply."""
    if not names:
        return ""
    ranges = []
    for char in sorted({name[0] for name in names}):
        if not ranges or ord(char) - ord(ranges[-1][-1]) > _SCRIPT_CODE_POINT_GAP:
            ranges.append([])
        ranges[-1].append(char)
    return (
        f"(?=[{''.join(map(_build_char_range, ranges))}]){_build_trie_pattern(names)}"
    )


def _build_trie_pattern(suffixes: Sequence[str], depth: int = 0) -> str:
    """Build a regex for the longest match among sorted, distinct `suffixes`, testing each shared prefix only once."""
    if depth == _MAX_NESTING:
        # Java compiles nested groups recursively, so very deep branches use a flat alternation, longest first.
        return f"(?:{'|'.join(map(re.escape, reversed(suffixes)))})"
    branches = {}
    for char, group in groupby(filter(None, suffixes), key=lambda suffix: suffix[0]):
        branch_suffixes = list(group)
        prefix = commonprefix(branch_suffixes)
        subpattern = (
            _build_trie_pattern(
                [suffix.removeprefix(prefix) for suffix in branch_suffixes], depth + 1
            )
            if len(branch_suffixes) > 1
            else ""
        )
        branches[char] = re.escape(prefix) + subpattern
    alternatives = branches.values()
    if len(branches) > _BRANCHES_PER_RANGE:
        # Java tries alternatives sequentially, so group them behind a lookahead on their first-character range.
        char_groups = batched(branches, max(_BRANCHES_PER_RANGE, isqrt(len(branches))))
        alternatives = (
            f"(?=[{_build_char_range(letters)}])(?:{'|'.join(map(branches.get, letters))})"
            for letters in char_groups
        )
    return f"(?:{'|'.join(alternatives)}){'' if suffixes[0] else '?'}"


def _build_char_range(letters: Sequence[str]) -> str:
    return f"{re.escape(letters[0])}-{re.escape(letters[-1])}"


def build_model_recogniser(load_extractor: Callable[[], PersonExtractor]) -> Recogniser:
    """Wrap a Python model in an Arrow UDF.

    `load_extractor` is called once per task and returns a function that extracts the first person from each text.
    """

    @F.arrow_udf("string")
    def first_person(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract_persons = load_extractor()
        for batch in batches:
            # Reposts are common, so deduplicate the texts in each batch before inference.
            encoded = batch.dictionary_encode()
            yield pa.array(
                list(extract_persons(encoded.dictionary.to_pylist())), pa.string()
            ).take(encoded.indices)

    return first_person


def build_ner_recogniser(
    load_model: Callable[[], Any], label: str = "Person"
) -> Recogniser:
    """Wrap a pretrained NER model with spaCy's interface: `pipe(texts)` yields documents that have `ents`."""

    def load_extractor() -> PersonExtractor:
        model = load_model()
        return lambda texts: (
            next(
                (entity.text for entity in document.ents if entity.label_ == label), ""
            )
            for document in model.pipe(texts)
        )

    return build_model_recogniser(load_extractor)
