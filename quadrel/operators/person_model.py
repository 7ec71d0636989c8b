"""A person name recogniser trained on labelled posts, for text without spaces between words.

Most names start and end at a script boundary. The labels determine which script sequences are valid for a name and
which adjacent characters allow a name boundary within a script run. These rules yield a few candidate spans per post,
which a logistic regression classifies using character and context features.

Spans are generated and scored with column expressions. Shapes and features are hashed into a fixed number of buckets,
so the model size is independent of the number of labels and no pruning is needed.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.literals import nested_literal
from quadrel.scaling import materialize, run_concurrently, rebalance_scan
from quadrel.storage import VersionedFolder

# One-character code for each script. All other letters map to `a`, and any other character maps to itself.
_SCRIPTS = {
    "K": r"\p{IsKatakana}ーｰﾞﾟ",
    "h": r"\p{IsHiragana}",
    "H": r"\p{IsHan}",
    "G": r"\p{IsHangul}",
    "0": r"\p{Nd}",
}
_BEFORE, _AFTER = (1, 2, 4), (1, 2, 4, 6)
_LEFT_PADDING = max(_BEFORE)
_MODEL_SCHEMA = """shapes array<int>, first_scripts string, longest int, leaders string, followers string,
                   n_buckets int, weights array<double>, intercept double"""


@dataclass(frozen=True)
class PersonTrainingConfig:
    """Hash bucket count for shapes and features, and logistic regression hyperparameters."""

    n_buckets: int = 1 << 16
    regularisation: float = 1e-5
    iterations: int = 30


@dataclass(frozen=True, eq=False)
class _ScriptRuns:
    """A text's padded `letters` and `scripts` arrays, segmented into single-script runs indexed from 0.

    `cuts` holds the start offset of each run, followed by the end offset of the text.
    """

    letters: Column
    scripts: Column
    cuts: Column

    def start_of(self, run: Column) -> Column:
        """Return the 0-based start offset of a run in the unpadded text."""
        return self.cuts[run] - _LEFT_PADDING

    def count(self) -> Column:
        return F.size(self.cuts) - 1

    def signs(self, start_run: Column, stop_run: Column) -> Column:
        """Return script codes of consecutive runs, e.g. `K・K` for two katakana words. Their hash is a *shape*."""
        return F.transform(
            F.sequence(start_run, stop_run - 1),
            lambda run: self.scripts[self.cuts[run]],
        )


@dataclass(frozen=True)
class SpanRules:
    """Candidate span constraints: hashed `shapes`, starting scripts, maximum length and same-script neighbours."""

    shapes: list[int]
    first_scripts: str
    longest: int
    leaders: str
    followers: str
    n_buckets: int

    def candidates(self, text: Column, start_limit: Column | None = None) -> Column:
        """Return an array of candidate name spans, left to right, each with `start` (0-based), `end` and `features`.

        If `start_limit` is given, only spans that start before that offset are included.
        """

        def build_candidates(runs: _ScriptRuns, limit: Column) -> Column:
            def featurise(span: Column) -> Column:
                return F.struct(
                    *_span_offsets(span), _hash_features(runs, span).alias("features")
                )

            start_runs = F.filter(
                self.first_runs(runs), lambda run: runs.start_of(run) < limit
            )
            spans = F.flatten(
                F.transform(start_runs, lambda run: self.spans_from(runs, run))
            )
            return F.transform(
                F.filter(spans, lambda span: span["start"] - _LEFT_PADDING < limit),
                featurise,
            )

        start_limit = F.length(text) if start_limit is None else start_limit
        return _with_script_runs(
            text,
            lambda runs: _let(start_limit, lambda limit: build_candidates(runs, limit)),
        )

    def first_runs(self, runs: _ScriptRuns) -> Column:
        """Return the indices of the runs in which a name can start."""
        indices = F.transform(runs.cuts, lambda _, run: run)
        return F.filter(
            indices, lambda run: runs.scripts[runs.cuts[run]].isin(*self.first_scripts)
        )

    def spans_from(self, runs: _ScriptRuns, start_run: Column) -> Column:
        """Return the candidates that start in `start_run`, left to right, with padded `start` and `end`, and `shape`.

        Spans that end in the same run share a shape, so the shape is checked once per end run.
        """
        chars, boundaries = runs.letters, runs.cuts
        shapes = set(self.shapes)
        is_known_shape = nested_literal(
            [bucket in shapes for bucket in range(self.n_buckets)], "array<boolean>"
        )

        def find_end_runs(script_codes: Column) -> Column:
            def hash_shape(n_runs: Column) -> Column:
                return F.hash(F.slice(script_codes, 1, n_runs))

            def is_candidate(n_runs: Column) -> Column:
                is_in_range = boundaries[start_run + n_runs - 1] < boundaries[
                    start_run + 1
                ] + (self.longest - 1)
                return (
                    is_in_range
                    & is_known_shape[F.pmod(hash_shape(n_runs), self.n_buckets)]
                )

            def build_end_run(n_runs: Column) -> Column:
                start = boundaries[start_run + n_runs - 1]
                end = boundaries[start_run + n_runs]
                return F.struct(
                    start.alias("start"),
                    end.alias("end"),
                    hash_shape(n_runs).alias("shape"),
                )

            return F.transform(
                F.filter(F.sequence(F.lit(1), F.size(script_codes)), is_candidate),
                build_end_run,
            )

        def is_valid_start(pos: Column) -> Column:
            return (pos == boundaries[start_run]) | chars[pos - 1].isin(*self.leaders)

        def build_spans_between(start: Column, end_run: Column) -> Column:
            def is_valid_end(pos: Column) -> Column:
                return (pos == end_run["end"]) | chars[pos].isin(*self.followers)

            def build_span(end: Column) -> Column:
                return F.struct(
                    start.alias("start"),
                    end.alias("end"),
                    end_run["shape"].alias("shape"),
                )

            ends = F.sequence(
                F.greatest(start, end_run["start"]) + 1,
                F.least(start + self.longest, end_run["end"]),
            )
            return F.transform(F.filter(ends, is_valid_end), build_span)

        def build_spans(end_runs: Column) -> Column:
            def build_spans_at(start: Column) -> Column:
                runs_in_range = F.filter(
                    end_runs, lambda end_run: end_run["start"] < start + self.longest
                )
                return F.flatten(
                    F.transform(
                        runs_in_range,
                        lambda end_run: build_spans_between(start, end_run),
                    )
                )

            return F.flatten(
                F.transform(
                    F.filter(
                        F.sequence(
                            boundaries[start_run], boundaries[start_run + 1] - 1
                        ),
                        is_valid_start,
                    ),
                    build_spans_at,
                )
            )

        lookahead_codes = runs.signs(
            start_run, F.least(start_run + self.longest, runs.count())
        )
        return _let(_let(lookahead_codes, find_end_runs), build_spans)


@dataclass(frozen=True)
class PersonModel:
    rules: SpanRules
    weights: list[float]
    intercept: float

    def first_person(self, text: Column) -> Column:
        """Recogniser that returns the top-scoring span overlapping the first likely name, or an empty string."""
        weights = nested_literal(self.weights, "array<double>")

        def add_weight(score: Column, feature: Column) -> Column:
            return score + F.zeroifnull(
                F.get(weights, F.pmod(F.hash(feature), self.rules.n_buckets))
            )

        def is_final(best: Column, start: Column) -> Column:
            return (best["score"] > 0) & (start >= best["end"])

        def extract_name(best: Column) -> Column:
            return F.substring(text, best["start"] + 1, best["end"] - best["start"])

        def find_first_name(runs: _ScriptRuns) -> Column:
            def update_best(best: Column, span: Column) -> Column:
                score = F.aggregate(
                    _hash_features(runs, span), F.lit(self.intercept), add_weight
                )
                scored_span = F.struct(score.alias("score"), *_span_offsets(span))
                return F.when(
                    is_final(best, span["start"] - _LEFT_PADDING), best
                ).otherwise(F.greatest(best, scored_span))

            def update_best_in_run(best: Column, run: Column) -> Column:
                new_best = F.aggregate(
                    self.rules.spans_from(runs, run), best, update_best
                )
                return F.when(is_final(best, runs.start_of(run)), best).otherwise(
                    new_best
                )

            empty_span = F.expr("named_struct('score', 0D, 'start', 0, 'end', 0)")
            return F.aggregate(
                self.rules.first_runs(runs),
                empty_span,
                update_best_in_run,
                extract_name,
            )

        return _with_script_runs(text, find_first_name)

    def publish(self, spark: SparkSession, root: str) -> None:
        """Publish the model under `root`, replacing the current version."""
        columns = asdict(self.rules) | {
            "weights": self.weights,
            "intercept": self.intercept,
        }
        with VersionedFolder(spark, root).publish() as folder:
            spark.createDataFrame(
                pa.Table.from_pylist([columns]), _MODEL_SCHEMA
            ).write.parquet(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "PersonModel":
        *rules, weights, intercept = spark.read.parquet(
            f"{VersionedFolder(spark, root).current()}/model"
        ).first()
        return cls(SpanRules(*rules), weights, intercept)


def fit_person_model(
    labels: DataFrame, config: PersonTrainingConfig = PersonTrainingConfig()
) -> PersonModel:
    """Train a model on `post_text` and `labelled_person` (the first person named, or empty if there is none).

    Rows whose label is null or does not occur in the text are ignored. Spans after a post's first person are also
    excluded, since they may be unlabelled person names.
    """
    valid_labels = labels.filter("contains(post_text, labelled_person)").selectExpr(
        "post_text",
        "labelled_person",
        "instr(post_text, labelled_person) - 1 AS person_start",
        "instr(post_text, labelled_person) - 1 + length(labelled_person) AS person_end",
    )
    rules = _learn_span_rules(valid_labels.filter("labelled_person != ''"), config)
    labelled_end = F.expr("if(labelled_person = '', length(post_text), person_end)")
    spans = materialize(
        rebalance_scan(valid_labels)
        .select(
            "person_start",
            "person_end",
            F.inline(rules.candidates(F.col("post_text"), labelled_end)),
        )
        .groupBy(
            F.col("features").alias("terms"),
            F.expr("double(start = person_start AND end = person_end) AS label"),
        )
        .agg(F.count("*").alias("copies"))
    )
    min_label, max_label = spans.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return PersonModel(rules, [], 1.0 if max_label else -1.0)

    # For integer terms, HashingTF assigns the same buckets as the SQL `hash` function.
    vectors = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=config.n_buckets
    ).transform(spans)
    lr_model = LogisticRegression(
        weightCol="copies",
        regParam=config.regularisation,
        maxIter=config.iterations,
        standardization=False,
    ).fit(vectors)
    return PersonModel(
        rules, lr_model.coefficients.toArray().tolist(), lr_model.intercept
    )


def _learn_span_rules(
    positive_labels: DataFrame, config: PersonTrainingConfig
) -> SpanRules:
    """Learn the span rules. Collected results are bounded by the bucket count or alphabet, not the label count."""
    person = F.col("labelled_person")
    shape = _with_script_runs(
        person, lambda runs: F.hash(runs.signs(F.lit(0), runs.count()))
    )
    name_stats = positive_labels.select(
        F.sort_array(F.collect_set(F.pmod(shape, config.n_buckets))),
        F.array_join(
            F.sort_array(F.collect_set(_to_script_codes(person.substr(1, 1)))), ""
        ),
        F.zeroifnull(F.max(F.length(person))),
    )
    boundary_chars = positive_labels.selectExpr(
        """stack(2, 'leaders', right(left(post_text, person_start), 1), left(labelled_person, 1),
                    'followers', substring(post_text, person_end + 1, 1), right(labelled_person, 1)
        ) AS (side, letter, own)"""
    )
    neighbours = (
        boundary_chars.filter(
            _to_script_codes(F.col("letter")) == _to_script_codes(F.col("own"))
        )
        .select("letter", "side")
        .distinct()
    )
    stats_row, neighbour_rows = run_concurrently(
        positive_labels.sparkSession,
        name_stats.first,
        lambda: sorted(neighbours.collect()),
    )
    preceding_chars, following_chars = (
        "".join(char for char, char_side in neighbour_rows if char_side == side)
        for side in ("leaders", "followers")
    )
    return SpanRules(*stats_row, preceding_chars, following_chars, config.n_buckets)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), lambda bound_value: func(bound_value)), 0)


def _to_script_codes(text: Column) -> Column:
    """Replace each character of the text with its script code."""
    codes = F.regexp_replace(
        text, rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{''.join(_SCRIPTS.values())}]]", "a"
    )
    for code, char_class in _SCRIPTS.items():
        codes = F.regexp_replace(codes, f"[{char_class}]", code)
    return codes


def _padded_chars(text: Column) -> Column:
    """Split the text into characters, padded with `_LEFT_PADDING` empty strings on the left and one on the right."""
    chars = F.array_remove(F.split(text, ""), "")
    return F.concat(F.array_repeat(F.lit(""), _LEFT_PADDING), chars, F.array(F.lit("")))


def _with_script_runs(text: Column, func: Callable[[_ScriptRuns], Column]) -> Column:
    """Segment the text into script runs once and pass them to `func`."""

    def segment(chars: Column, scripts: Column) -> Column:
        boundaries = F.filter(
            F.sequence(F.lit(_LEFT_PADDING), F.size(scripts) - 1),
            lambda pos: scripts[pos - 1] != scripts[pos],
        )
        return _let(
            boundaries, lambda offsets: func(_ScriptRuns(chars, scripts, offsets))
        )

    return _let(
        _padded_chars(text),
        lambda chars: _let(
            _padded_chars(_to_script_codes(text)),
            lambda scripts: segment(chars, scripts),
        ),
    )


def _span_offsets(span: Column) -> list[Column]:
    """Return a span's 0-based `start` and `end` offsets in the unpadded text."""
    return [(span[field] - _LEFT_PADDING).alias(field) for field in ("start", "end")]


def _hash_features(runs: _ScriptRuns, span: Column) -> Column:
    chars, scripts = runs.letters, runs.scripts
    start = span["start"]
    end = span["end"]
    shape = span["shape"]
    left_context = [chars[start - n] for n in range(_LEFT_PADDING, 0, -1)]
    # Characters past the end of the text are null, which `hash` ignores.
    right_context = [F.get(chars, end + n if n else end) for n in range(max(_AFTER))]
    features = [
        [F.transform(F.sequence(start, end - 1), lambda pos: chars[pos])],
        [chars[start]],
        [chars[end - 1]],
        [shape],
        [shape, end - start],
        [scripts[start - 1], scripts[start]],
        [scripts[end - 1], scripts[end]],
        [*left_context[-2:], *right_context[:2]],
        *(left_context[-n:] for n in _BEFORE),
        *(right_context[:n] for n in _AFTER),
    ]
    return F.array(
        *(
            F.hash(F.lit(feature_id), *values)
            for feature_id, values in enumerate(features)
        )
    )
