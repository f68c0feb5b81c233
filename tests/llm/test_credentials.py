"""All credentials in this file are fake test data."""

import hashlib
import random
import re

from shopgauge.llm import credentials, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
)
from tests.support import assert_same_rows

_ACCESS = "AKIA" + "MADEUP00" * 2
_KEY = "madeUP/x" * 5
_HEX = "0123456789abcdef" * 2
_STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 20),
    "hex": ("()([0-9a-f]+)", 24),
}


def _generate_random_text(seed: int, num_fragments: int) -> str:
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "pwd",
        "user",
        "host",
        "=",
        "=",
        ":",
        '"',
        " ",
        " ",
    ]
    fragments += [
        "\n",
        "\n\n",
        "é",
        "🙂",
        "abc",
        "x.y",
        "://",
        "@",
        "AKIA",
        _ACCESS,
        _KEY,
        _HEX[:12],
    ]
    fragments += [" 192.0.2.7", " ann@example.org"]
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


def _reference_credential_links(text: str, max_distance: int) -> list[tuple]:
    candidates = [
        (match.start(1), rank, match.end(1), rule)
        for rank, rule in enumerate(credentials.RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]

    def has_linked_match(start, end, rule):
        return any(
            (rule.role == "secret") != (other_rule.role == "secret")
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            and not re.search(
                r"\n *\n", text[min(start, other_start) : max(start, other_start)]
            )
            for other_start, _, other_end, other_rule in candidates
        )

    spans = {}
    for start, _, end, rule in sorted(candidates):
        if (
            rule.strong
            or has_linked_match(start, end, rule)
            and (start, end) not in spans.values()
        ):
            spans[rule.kind, start, end, rule.strong] = start, end
    return list(spans)


def test_query_strong_spans_match_regex_reference(spark, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + [(i, _generate_random_text(i, 150)) for i in range(200)]
        + [(-1, "token=token = abcdefg")]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(
                _STRONG_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[2]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span for *_, span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *(sum(s[1] == rank for s in spans) for rank in range(3)), digest)
        )
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert_same_rows(result_df.drop("spans"), expected)
    assert_no_python_udfs(result_df)


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    # Each case is (text, expected strong spans, expected weak spans appended after them).
    cases = [
        ("token=abcdef", "assign:0:12", ""),
        ("token=abcde", "", ""),
        (f'é🙂 "API_KEY" : "{_HEX}"', "assign:4:48,hex:16:48", ""),
        (f"my_secret={_ACCESS}", "assign:3:30,access:10:30", ""),
        ("password=letmein user=ann", "assign:0:16", ",user:22:25"),
    ]
    rows = [(i, text) for i, (text, _, _) in enumerate(cases)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            i,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            strong_spans + weak_spans,
        )
        for i, (_, strong_spans, weak_spans) in enumerate(cases)
    ]
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert_same_rows(result_df.select("doc_id", "base_sha256", "spans"), expected)


def test_interval_join_matches_pairwise_comparison(spark):
    rows = [(i, _generate_random_text(i, 200)) for i in range(150)]
    result_df = credentials.find_secrets(
        documents(spark, rows + rows[:5], "secrets", "key"), reach=30
    )
    expected = [
        (doc_id, _reference_credential_links(text, 30))
        for doc_id, text in rows + rows[:5]
    ]
    assert sum(not is_strong for _, spans in expected for *_, is_strong in spans) > 50
    actual = [
        (row.doc_id, list(map(tuple, row.secrets))) for row in result_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_redacts_weak_matches_only_when_linked(spark):
    cases = {
        "user: ann\npwd: b!g\nhost: db.example.org": "user: #\npwd: #\nhost: #",
        "see pg://ann:b!g@db.example.org:5432/shop": "see pg://#:#@#/shop",
        f"\ufeff🙂 {_ACCESS}\ufeffé {_KEY}.": "\ufeff🙂 #\ufeffé #.",
        f"token = '{_HEX}' or {_HEX}": "token = '#' or #",
        "user=ann password=letmein!now": "user=# password=#",
        "ann@example.org on 192.0.2.7:22, pass: b!g": "# on #, pass: #",
        f"{_HEX} " * 3000: "# " * 3000,
    }
    negative_cases = [
        "user: ann\nhost: db.example.org, https://example.org",
        "ann@example.org on 192.0.2.7",
        f"pwd: b!g {_KEY}",
        "user: ann\n\npwd: b!g",
        "[one]\nuser=ann\n[two]\npwd=b!g",
        f"user: ann {generate_text(1, 80)} pwd: b!g",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate([*cases, *negative_cases]))
    redacted_df = credentials.redact_secrets(
        documents(spark, rows, "gaps", "a.b"), mark="#"
    )
    assert_same_rows(
        redacted_df, [(i, cases.get(text, text), "extra", "extra") for i, text in rows]
    )
    assert_no_python_udfs(redacted_df)


def test_links_settings_at_any_distance_within_config_section(spark):
    padding = "".join(f"option_{n} = some_value\n" for n in range(40))
    cases = {
        f"[db]\nuser: ann\nhost: db1\n{padding}pwd: b!g": f"[db]\nuser: #\nhost: #\n{padding}pwd: #",
        f"x\n[db]\nuser=ann\n\n{padding}\npwd=b!g\n": f"x\n[db]\nuser=#\n\n{padding}\npwd=#\n",
        f"  pwd: b!g\r\n{padding}  user: ann\r\n": f"  pwd: #\r\n{padding}  user: #\r\n",
    }
    negative_cases = [
        f"[one]\nuser=ann\n{padding}[two]\npwd=b!g",
        f"[one]\nuser=ann\n{padding}---\npwd=b!g",
        f"[one]\nuser=ann\n{padding * 200}host=db1",
        f"user: ann\n{generate_text(1, 80)}\npwd: b!g",
        f"[one]\npwd=b!g\n{padding}\nWrite to ann@example.org for help.",
    ]
    rows = list(enumerate([*cases, *negative_cases]))
    redacted_df = credentials.redact_secrets(documents(spark, rows), mark="#")
    assert_same_rows(redacted_df, [(i, cases.get(text, text)) for i, text in rows])


def test_empty_table_has_no_secrets(spark):
    assert credentials.find_secrets(documents(spark, [])).collect() == []
