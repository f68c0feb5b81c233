"""Tests for directory scanning, regex search, and table lineage across scripts."""

import pytest

from shopgauge.frames import create_literal_df
from shopgauge.operators.search import (
    find_downstream_tables,
    find_first_matches,
    extract_table_usage,
)
from shopgauge.plans.tree_search import search_tree
from shopgauge.sources.text_tree import list_files, scan_text_tree
from tests.support import assert_same_rows

# Synthetic scripts, keyed by relative path.
_TREE = {
    "twice.sql": b"select * from orders\nunion select * from  orders",
    "split.sql": b"select * from\norders\n",
    "upper.sql": b"SELECT * FROM ORDERS\n",
    "empty.sql": b"",
    ".backup/_old copy.sql": b"-- from\torders\r\n",
    "a/b/c/d/100% [draft]*.gz": b"from orders",
    "_jobs/备注.txt": "上游 from orders".encode() + b" \xff",
}


@pytest.fixture
def root(tmp_path) -> str:
    root_dir = tmp_path / "script tree"
    for path, content in _TREE.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    (root_dir / "a" / "loop").symlink_to(root_dir)
    return str(root_dir)


def test_scan_text_tree_reads_all_files(spark, root):
    expected = [
        (path, content.decode(errors="replace")) for path, content in _TREE.items()
    ]
    assert_same_rows(scan_text_tree(spark, root), expected)


def test_list_files_finds_all_files_when_folders_exceed_task_limit(spark, root):
    assert_same_rows(
        list_files(spark, root, folders_per_task=1), [(path,) for path in _TREE]
    )


def test_search_returns_each_matching_file_once(spark, root):
    expected = set(_TREE) - {"split.sql", "upper.sql", "empty.sql"}
    assert_same_rows(
        search_tree(spark, root, r"from\s+orders"), [(path,) for path in expected]
    )


def test_search_requires_single_pattern_and_existing_root(spark, root):
    with pytest.raises(TypeError, match="exactly one pattern"):
        search_tree(spark, root, ["from", "join"])
    with pytest.raises(FileNotFoundError):
        search_tree(spark, f"{root}/absent", "from")


def test_splits_lines_on_line_feeds_only(spark):
    documents_df = create_literal_df(
        spark, "id, text", [(1, "\n\na\rb\nb"), (2, ""), (3, None)]
    )
    matches_df = find_first_matches(documents_df, "id", ["a.b", "^b", "a$"])
    assert_same_rows(matches_df, [(1, 1, 3), (2, 1, 4)])


def test_trailing_line_feed_does_not_add_empty_line(spark, tmp_path):
    texts = {
        "none": "",
        "ended": "abc\n",
        "inner": "a\n\nb",
        "only": "\n",
        "last": "a\n\n",
    }
    matches_df = find_first_matches(
        create_literal_df(spark, "id, text", texts.items()), "id", ["^$"]
    )
    assert_same_rows(matches_df, [(1, "inner", 2), (1, "only", 1), (1, "last", 2)])
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    assert_same_rows(
        search_tree(spark, str(tmp_path), "^$"), [("inner",), ("only",), ("last",)]
    )


def test_extracts_table_names_after_keywords_on_same_line(spark):
    text = "valid_from x, t.from y\nFROM\tfrom Join b\r\nfrom\nc\nINTO table B from (d) join b"
    usage_df = extract_table_usage(
        create_literal_df(spark, "path, text", [("p", text)])
    ).drop("path")
    assert_same_rows(
        usage_df,
        [
            ("from", "read", 1, 2),
            ("join", "read", 1, 2),
            ("b", "read", 2, 2),
            ("b", "write", 1, 5),
        ],
    )


def test_lineage_handles_cycles_and_multi_output_scripts(spark):
    scripts = [
        ("both", "from src join other into table a overwrite table b"),
        ("onward", "from b into table c"),
        ("back", "from c into table src into table a"),
        ("unrelated", "from x into table y"),
    ]
    usage_df = extract_table_usage(create_literal_df(spark, "path, text", scripts))
    assert_same_rows(
        find_downstream_tables(usage_df, ["src", "unused"]),
        [("src", "a", 1), ("src", "b", 1), ("src", "c", 2)],
    )
