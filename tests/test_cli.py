import pytest

from quadrel.cli import QUERIES, main
from tests.helpers import (
    timestamp_at_minute,
    make_post_line,
    make_recorded_line,
    write_lines,
)


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_writes_result_and_rejects_existing_output_dir(
    spark, awkward_dir, tmp_path
):
    arguments = [
        "query",
        "depth_histogram",
        awkward_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    main(arguments)
    with pytest.raises(SystemExit, match="already exists"):
        main(arguments)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 32


def test_counts_mentions_in_recorded_feed(spark, tmp_path, capsys):
    # The posts are synthetic test data.
    write_lines(
        tmp_path / "feed/1.json",
        [
            make_recorded_line(timestamp_at_minute(minute), make_post_line("go Quim"))
            for minute in (1, 30)
        ],
    )
    roster_path = write_lines(
        tmp_path / "roster.csv", ["name_alias,name_canonical", "Quim,Quimvor"]
    )
    names_path = write_lines(tmp_path / "names.txt", ["Quim"])
    main(
        [
            "mentions",
            str(tmp_path / "feed"),
            roster_path,
            str(tmp_path / "out"),
            "--names",
            names_path,
            "--recorded",
        ]
    )
    assert capsys.readouterr().out.count("Quimvor") == 2
