"""Tests for chat threading and formatting. All chat turns and names are synthetic."""

import random
import re
import textwrap

from quadrel.llm.chat_threads import build_threads, format_chats, thread_messages
from tests.llm.corpus import make_df, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"


def run_thread_messages(spark, rows):
    return thread_messages(make_df(spark, rows, SCHEMA)).orderBy("conv_id", "position")


def test_threads_replies_by_quoted_text_and_strips_quotes(spark):
    rows = [
        (1, 0, "ann", "Where shall we meet on Friday? Bring the maps."),
        (1, 1, "bo", "> WHERE shall we\r\n> meet on friday?\r\nAt the station."),
        (1, 2, "cy", "On Monday, Ann wrote:\n\n  > Bring the maps\n\nI have none."),
        (
            1,
            3,
            "ann",
            "> Ann wrote:\n> > Where shall we meet on Friday?\n> At the station.\nGood. 2 > 1",
        ),
        (1, 4, "bo", "See you"),
        (1, 5, "di", "> Words from elsewhere.\n> Later words.\nWho said so?"),
        (1, 6, "ed", "Later words."),
        (2, 0, "ann", " Untouched. Bo wrote:\n"),
        (2, 1, "bo", "> At the station.\nWrong thread."),
    ]
    assert [
        row[:5] + (row.text,) for row in run_thread_messages(spark, rows).collect()
    ] == [
        (1, 0, 0, 0, None, "Where shall we meet on Friday? Bring the maps."),
        (1, 1, 1, 1, 0, "At the station."),
        (1, 2, 2, 3, 1, "Good. 2 > 1"),
        (1, 3, 3, 4, None, "See you"),
        (1, 4, 4, 5, None, "Who said so?"),
        (1, 5, 5, 6, None, "Later words."),
        (1, 6, 1, 2, 0, "I have none."),
        (2, 0, 0, 0, None, " Untouched. Bo wrote:\n"),
        (2, 1, 1, 1, None, "Wrong thread."),
    ]


def test_reconstructs_large_reply_tree_from_quotes(spark):
    rng = random.Random(7)
    bodies = [f"{generate_text(turn, 12)}." for turn in range(200)]
    parents = [None] + [
        rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 200)
    ]

    def render_message(turn, quote_depth):
        if parents[turn] is None or not quote_depth:
            return textwrap.fill(bodies[turn], 30)
        return (
            textwrap.indent(render_message(parents[turn], quote_depth - 1), "> ")
            + "\n"
            + bodies[turn]
        )

    def walk(turn, depth):
        yield turn, depth, parents[turn], bodies[turn].split()
        for child in (n for n, parent in enumerate(parents) if parent == turn):
            yield from walk(child, depth + 1)

    actual = run_thread_messages(
        spark, [(5, turn, "user", render_message(turn, 3)) for turn in range(200)]
    ).collect()
    assert [row.position for row in actual] == list(range(200))
    assert [
        (row.turn, row.depth, row.quoted_turn, row.text.split()) for row in actual
    ] == list(walk(0, 0))


def test_formats_edge_case_rows_in_parts_without_python_udfs(spark):
    long_quote = "\n".join(f"> line {n}" for n in range(20_000))
    rows = [
        (None, 1, "user", "line 19999"),
        (None, 2, "user", long_quote + "\nshort"),
        (3, None, "user", "last"),
        (3, 0, None, None),
        (3, 1, "user", "again"),
        (3, 1, "user", "again"),
        (2, 0, "user", "twice"),
        (2, 0, "user", "twice"),
        (4, 0, "user", "tie"),
        (4, 0, "user", ""),
    ]
    chats_df = format_chats(
        build_threads(make_df(spark, rows, SCHEMA), max_messages=2), "[%s]%s;"
    )
    *actual, tied_row = map(tuple, chats_df.orderBy("conv_id", "part").collect())
    assert actual == [
        (None, 0, 2, 1, [1, 2], "[user]line 19999;[user]short;"),
        (2, 0, 1, 0, [0], "[user]twice;"),
        (3, 0, 2, 0, [0, 1], "[unknown];[user]again;"),
        (3, 1, 1, 0, [None], "[user]last;"),
    ]
    assert tied_row[-1] in ("[user]tie;[user];", "[user];[user]tie;")
    assert not re.search(
        "Python|Pandas|Arrow", chats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(build_threads(make_df(spark, [], SCHEMA))).count() == 0
