"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from shopgauge.cli import main
from shopgauge.days import parse_run_date

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("publish --source s --target t 2015-02-30", "YYYY-MM-DD"),
        ("publish --source s --target t --zone Nowhere", "unknown time zone"),
        ("publish --target t", "--source"),
        ("publish --namespace n --table shop=x --target t", "NAME=FULL_NAME"),
        ("backfill --source s --target t 2015-01-02 2015-01-01", "is after"),
        ("search one two root", "unrecognized"),
        ("query reviews.nothing --source s", "no query"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_publish_run_date_defaults_to_today(example_tables, tmp_path):
    start_date = parse_run_date(None)
    main(["publish", "--source", example_tables, "--target", str(tmp_path)])
    valid_partitions = {
        f"stat_date={run_date - timedelta(1)}"
        for run_date in (start_date, parse_run_date(None))
    }
    (partition_dir,) = tmp_path.glob("refund_report/stat_date=*")
    assert partition_dir.name in valid_partitions


def test_query_prints_result_rows(example_tables, capsys):
    main(["query", "figures.reviews_total", "--source", example_tables])
    header, *rows = capsys.readouterr().out.splitlines()
    assert (header, sorted(rows)) == (
        "dt\treviews_total",
        ["2015-01-26\t1", "2015-01-27\t5"],
    )


def test_search_prints_matching_paths(tmp_path, capsys):
    (tmp_path / ".job.sql").write_text("select 1 from refunds")
    (tmp_path / "other.sql").write_text("select 1")
    main(["search", "refunds$", str(tmp_path)])
    assert capsys.readouterr().out == ".job.sql\n"


def test_missing_input_exits_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["search", "refunds", f"{tmp_path}/absent"])
    assert (
        capsys.readouterr().err == f"shopgauge: there is no folder {tmp_path}/absent\n"
    )
