"""All names and posts in this module are synthetic test data."""

from itertools import groupby
from random import Random
from time import perf_counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quadrel.operators.mentions import posts_with_person, with_first_person
from quadrel.operators.person_model import PersonModel, SpanRules, fit_person_model
from quadrel.operators.recognisers import (
    build_ner_recogniser,
    build_name_list_recogniser,
)
from quadrel.plans import feed, feed_streams
from tests.awkward_tables import NAMES, make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


def make_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "post_text string")


@pytest.mark.parametrize("n_names", [150, 20_000])
def test_name_list_returns_leftmost_longest_match(spark, n_names):
    rng = Random(2)
    alphabet = "ab.|()[]\\^-&* \n𠮷𠮸朧"
    names = [
        *NAMES,
        *("".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(n_names)),
    ]
    names += ["z" * length for length in range(1, 400, 2)]
    texts = [
        "".join(rng.choices([*alphabet, *NAMES[:6]], k=rng.randint(0, 8)))
        for _ in range(1000)
    ]
    texts += ["z" * 300, "z" * 1000]
    expected = []
    for text in texts:
        if matches := [name for name in names if name in text]:
            person = min(matches, key=lambda name: (text.index(name), -len(name)))
            expected.append((text, person, text.index(person) + 1))
    recogniser = build_name_list_recogniser(make_texts_df(spark, [*names, "", None]))
    assert_same_rows(
        posts_with_person(make_texts_df(spark, [*texts, None]), recogniser), expected
    )


def test_name_list_over_broadcast_limit_gives_same_matches_without_collect(
    spark, monkeypatch
):
    rng, alphabet = Random(3), "ab.( \n𠮷朧"
    names = ["".join(rng.choices(alphabet, k=rng.choice([2, 3, 5]))) for _ in range(60)]
    texts = [
        "".join(rng.choices([*alphabet, *names[:4]], k=rng.randint(0, 8)))
        for _ in range(500)
    ]
    names_df = make_texts_df(spark, [*names, "", None])
    posts_df = make_texts_df(spark, [*texts, None] * 2)
    expected = collect_sorted_rows(
        with_first_person(posts_df, build_name_list_recogniser(names_df))
    )
    with monkeypatch.context() as patch:
        patch.setattr("quadrel.scaling.BROADCAST_BYTES", 100)
        patch.setattr(
            type(names_df), "toArrow", lambda _: pytest.fail("The list was collected.")
        )
        joined_df = with_first_person(posts_df, build_name_list_recogniser(names_df))
    assert collect_sorted_rows(joined_df) == expected
    assert "regexp_extract" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        feed.unmatched_persons,
        feed_streams.first_person_stream,
        feed_streams.mention_counts_deduplicated,
    ],
)
def test_name_list_join_fallback_preserves_batch_and_stream_results(
    spark, awkward_dir, monkeypatch, settings, query
):
    expected = collect_sorted_rows(query(spark, awkward_dir))
    monkeypatch.setattr("quadrel.scaling.BROADCAST_BYTES", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert expected and collect_sorted_rows(query(spark, awkward_dir)) == expected


def test_empty_name_list_returns_no_matches(spark):
    assert posts_with_person(
        make_texts_df(spark, ["a", ""]),
        build_name_list_recogniser(make_texts_df(spark, [""])),
    ).isEmpty()


def test_ner_recogniser_returns_first_person_and_runs_once_per_post(spark):
    def load_stub_model():
        def make_entity(word):
            return SimpleNamespace(
                text=word, label_="Person" if word.istitle() else "Place"
            )

        return SimpleNamespace(
            pipe=lambda texts: (
                SimpleNamespace(ents=map(make_entity, text.split())) for text in texts
            )
        )

    texts = ["harbour Quim Bex", "harbour", "", None, "harbour Quim Bex"]
    mentions_df = posts_with_person(
        make_texts_df(spark, texts), build_ner_recogniser(load_stub_model)
    )
    assert collect_sorted_rows(mentions_df) == [("harbour Quim Bex", "Quim", 9)] * 2
    assert get_physical_plan(mentions_df).count("ArrowEvalPython") == 1


def test_trained_model_is_accurate_on_holdout_and_unchanged_after_reload(
    spark, shared_tables, tmp_path
):
    input_dir = shared_tables / "sf0.01"
    predictions_df = feed.person_recogniser_learned(
        spark, str(input_dir), str(tmp_path)
    )
    reloaded = PersonModel.load(spark, str(tmp_path)).first_person
    labels_df = spark.read.parquet(str(input_dir / "post_labels.parquet"))
    rows = (
        predictions_df.join(labels_df, "label_id")
        .withColumn("again", reloaded(F.col("post_text")))
        .collect()
    )
    assert all(
        row.predicted_person in row.post_text and row.again == row.predicted_person
        for row in rows
    )
    holdout_rows = [
        row for row in rows if row.held_out and row.labelled_person is not None
    ]
    assert sum(
        row.predicted_person == row.labelled_person for row in holdout_rows
    ) >= 0.88 * len(holdout_rows)


def test_held_out_labels_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    labels = make_edge_case_tables()["post_labels"]
    modified_labels = [
        (label_id, text, person if label_id % 5 else text)
        for label_id, text, person in labels
    ]
    baseline = collect_sorted_rows(feed.person_recogniser_learned(spark, awkward_dir))
    assert len(baseline) == sum(text is not None for _, text, _ in labels)
    assert (
        collect_sorted_rows(
            feed.person_recogniser_learned(
                spark, write_tables(tmp_path, post_labels=modified_labels)
            )
        )
        == baseline
    )


@pytest.mark.parametrize(
    ("label", "prediction"), [(None, ""), ("", ""), ("朧鞍", "朧鞍")]
)
def test_model_handles_single_class_labels(spark, tmp_path, label, prediction):
    input_dir = write_tables(tmp_path, post_labels=[(1, "朧鞍だ", label)])
    assert collect_sorted_rows(feed.person_recogniser_learned(spark, input_dir)) == [
        (1, False, prediction)
    ]


def test_model_recognises_rare_name_shape_without_python_udf(spark):
    rows = [row[1:] for row in make_edge_case_tables()["post_labels"]] + [
        ("Q7★ペ選手ナイス", "Q7★ペ")
    ] * 2
    model = fit_person_model(
        spark.createDataFrame(rows, "post_text string, labelled_person string")
    )
    mentions_df = posts_with_person(
        make_texts_df(spark, ["X3★ド選手ナイス", "", None]), model.first_person
    )
    assert collect_sorted_rows(mentions_df.select("person")) == [("X3★ド",)]
    assert "EvalPython" not in get_physical_plan(mentions_df)


def test_model_recognises_name_with_rare_adjacent_character(spark):
    rare_rows = [("Quimbexwww", "Quimbex"), ("zzQuimbex", "Quimbex")]
    rows = [
        ("Quimbex選手ナイス", "Quimbex"),
        ("harbour最高", ""),
    ] * 2_000 + rare_rows * 3
    model = fit_person_model(
        spark.createDataFrame(rows, "post_text string, labelled_person string")
    )
    mentions_df = posts_with_person(
        make_texts_df(spark, ["Quimbexwww", "zzQuimbex", "harbour最高"]),
        model.first_person,
    )
    assert collect_sorted_rows(mentions_df.select("post_text", "person")) == rare_rows


def test_model_short_circuits_after_first_person_match(spark):
    shape_bucket = spark.range(1).select(F.pmod(F.hash(F.lit(["H"])), 1024)).first()[0]
    rules = SpanRules([shape_bucket], "H", 24, "", "", 1024)
    posts_df = make_texts_df(spark, ["朧だ" * 20_000]).coalesce(1)

    def time_prediction(intercept, expected_person):
        predictions_df = posts_df.select(
            PersonModel(rules, [], intercept).first_person(F.col("post_text"))
        )
        start_time = perf_counter()
        assert collect_sorted_rows(predictions_df) == [(expected_person,)]
        return perf_counter() - start_time

    full_search_seconds = time_prediction(-1.0, "")
    assert min(time_prediction(1.0, "朧") for _ in range(3)) < full_search_seconds / 4


def test_candidates_match_span_rules_and_saved_model_features(spark):
    script_by_char = {
        "x": "a",
        "w": "a",
        "朧": "H",
        "𠮷": "H",
        "ペ": "K",
        "だ": "h",
        "・": "・",
        " ": " ",
    }
    shapes = ["a", "H", "aH", "H・K", "a a"]
    max_length = 4
    preceding_chars = "w𠮷"
    following_chars = "w"
    n_buckets = 1 << 16
    rng = Random(5)
    texts = sorted(
        {
            "".join(
                rng.choices([*script_by_char, "xw", "朧・ペ"], k=rng.randint(0, 12))
            )
            for _ in range(300)
        }
    )
    spans = []
    for text in texts:
        chars = [""] * 4 + [*text, ""]
        scripts = [script_by_char.get(char, "") for char in chars]
        for start in range(4, len(chars) - 1):
            for end in range(start + 1, min(start + max_length + 1, len(chars))):
                shape = [script for script, _ in groupby(scripts[start:end])]
                is_valid_start = (
                    scripts[start - 1] != scripts[start]
                    or chars[start - 1] in preceding_chars
                )
                is_valid_end = (
                    scripts[end - 1] != scripts[end] or chars[end] in following_chars
                )
                if is_valid_start and is_valid_end and "".join(shape) in shapes:
                    spans.append((text, chars, scripts, shape, start, end))
    feature_exprs = [
        "slice(l, i + 1, j - i)",
        "l[i]",
        "l[j - 1]",
        "hash(shape)",
        "hash(shape), j - i",
    ]
    feature_exprs += [
        "slice(s, i, 2)",
        "slice(s, j, 2)",
        "slice(l, i - 1, 2), slice(l, j + 1, 2)",
    ]
    feature_exprs += [f"slice(l, i + 1 - {n}, {n})" for n in (1, 2, 4)] + [
        f"slice(l, j + 1, {n})" for n in (1, 2, 4, 6)
    ]
    features = ", ".join(
        f"hash({index}, {expr})" for index, expr in enumerate(feature_exprs)
    )
    schema = "text string, l array<string>, s array<string>, shape array<string>, i int, j int"
    expected_df = spark.createDataFrame(spans, schema).selectExpr(
        "text", "i - 4", "j - 4", f"array({features})"
    )
    buckets = (
        spark.range(1)
        .select(*(F.pmod(F.hash(F.lit([*shape])), n_buckets) for shape in shapes))
        .first()
    )
    rules = SpanRules(
        list(buckets), "Ha", max_length, preceding_chars, following_chars, n_buckets
    )
    candidates_df = make_texts_df(spark, [*texts, None]).select(
        "*", F.inline(rules.candidates(F.col("post_text")))
    )
    assert spans and candidates_df.collect() == expected_df.collect()


def test_saved_model_requires_only_posts_and_mostly_agrees_with_name_list(
    spark, shared_tables, tmp_path
):
    input_dir = shared_tables / "sf0.01"
    fit_person_model(
        spark.read.parquet(str(input_dir / "post_labels.parquet"))
    ).publish(spark, str(tmp_path / "model"))
    spark.read.parquet(str(input_dir / "posts.parquet")).write.parquet(
        str(tmp_path / "posts.parquet")
    )
    name_list_matches = set(
        collect_sorted_rows(feed_streams.first_person_stream(spark, str(input_dir)))
    )
    model_matches = set(
        collect_sorted_rows(
            feed_streams.first_person_language_model(
                spark, str(tmp_path), str(tmp_path / "model")
            )
        )
    )
    assert len(name_list_matches & model_matches) >= 0.85 * len(name_list_matches)
