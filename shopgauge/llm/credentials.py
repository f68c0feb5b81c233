"""Detect and redact secrets using only built-in Spark functions.

Strong matches are always reported. Weak matches, such as a short password, username or host, are
reported only when they form a credential: a secret paired with an identifier or an endpoint. An
interval join links nearby matches within the same scope. Matches in the same configuration
section are linked regardless of distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.sql import named
from shopgauge.llm.arrays import let, prefix_sums
from shopgauge.llm.rows import to_keyed_rows, row_key, text_or_empty, join_results
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize_as_parquet

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class DetectionRule:
    """A Java regex with a single capture group that holds the detected value and ends the match.

    Matches are leftmost and non-overlapping; spans shorter than `min_length` are dropped after
    matching. Texts that contain none of the `hints` are skipped.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    strong: bool = False
    hints: tuple[str, ...] = ("",)


def _assignment_rule(
    kind: str,
    role: str,
    name_pattern: str,
    value_pattern: str,
    min_length: int,
    strong=False,
) -> DetectionRule:
    """Build a case-insensitive rule for `name = value` and `name: value`, with optional quotes."""
    pattern = rf"""(?i)(?:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern}+)"""
    return DetectionRule(kind, role, pattern, min_length, strong, hints=("=", ":"))


# Key names for each credential component in configuration files and connection strings.
_STRONG_NAMES = "password|passwd|secret|token|api_?key"
_SECRET_NAMES = (
    "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|(?:secret|account|private)_?key)"
)
_USER_NAMES = "(?<![a-z])(?:user(?:_?name|[ _]?id)?|uid|login|(?:client|account|key)_?(?:id|name))"
_HOST_NAMES = "(?<![a-z])(?:host(?:name)?|server|endpoint)"
# 40 mixed-case base64 characters, the format of a cloud provider's secret key.
_BARE_KEY = (
    "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
    "(?=.{0,39}[a-z])(?=.{0,39}[A-Z])(.{40})"
)
_EMAIL_ADDRESS = r"""(?<![^\s"'<(,;])([A-Za-z0-9_.+-]++@[A-Za-z0-9.-]*[A-Za-z0-9])"""
_IP_ADDRESS = r"(?<![\d.])(\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?)(?!\.?\d)"

RULES = (
    _assignment_rule(
        "assign", SECRET, _STRONG_NAMES, "[A-Za-z0-9+/_.=-]", 6, strong=True
    ),
    DetectionRule(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong=True, hints=("AKIA",)
    ),
    DetectionRule("hex", SECRET, "([0-9a-f]{24,})", strong=True),
    _assignment_rule("password", SECRET, _SECRET_NAMES, r"""[^\s"',;]""", 3),
    DetectionRule(
        "password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", hints=("://",)
    ),
    DetectionRule("key", SECRET, _BARE_KEY),
    _assignment_rule("user", IDENTIFIER, _USER_NAMES, "[A-Za-z0-9_.@-]", 2),
    DetectionRule(
        "user", IDENTIFIER, r"://([^\s:/@]++)(?=(?::[^\s/@]*+)?@)", hints=("://",)
    ),
    DetectionRule("user", IDENTIFIER, _EMAIL_ADDRESS, hints=("@",)),
    DetectionRule("endpoint", ENDPOINT, _IP_ADDRESS),
    _assignment_rule(
        "endpoint", ENDPOINT, _HOST_NAMES, "(?![a-z]+://)[A-Za-z0-9.:-]", 3
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        r"://(?:[^\s/@]*+@)?([A-Za-z0-9.:-]*[A-Za-z0-9])",
        hints=("://",),
    ),
)

# A scope ends before a blank line, a [section] header or a line of dashes.
_SCOPE_END = DetectionRule(
    "scope", "scope", r"(\n)(?=[ \t\r]*+\n|\[[^\]\n]*+\]\r?\n|---)"
)
_DASH_SEPARATOR = DetectionRule("scope", "dashes", r"(\n)(?=---)", hints=("\n---",))
# Text counts as configuration if it follows a [section] header or is a run of `name = value` lines.
_SECTION_HEADER = DetectionRule(
    "scope", "heading", r"(?m)^(\[)(?=[^\]\n]*+\]\r?\n)", hints=("[",)
)
_COMMENT = r"[ \t]*+[#;][^\n]*+"
_SETTING = (
    r"""[ \t-]*+(?:export )?["']?[\w.-]++["']?\x20*+[:=]\x20*+(?:"[^"\n]*+",?|'[^'\n]*+'|\S*+)"""
    rf"(?:{_COMMENT}|[ \t\r]*+)(?:\n|\z)"
)
_ANY_SETTING = DetectionRule(
    "scope", "setting", rf"(?m)^((?:{_SETTING})++)", hints=("]\n", "]\r")
)
_SETTINGS_BLOCK = DetectionRule(
    "scope",
    "settings",
    rf"(?m)^({_SETTING}(?:(?:{_COMMENT}\n)*+{_SETTING})++)",
    hints=("=", ":"),
)


def _match_spans(text: Column, rule: DetectionRule, rank: int) -> Column:
    """Return the spans matched by a rule, deriving offsets from the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)

    def build_bounds(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        return F.zip_with(matches, ends, build_bounds)

    def build_span(value: Column, match: Column) -> Column:
        return F.struct(
            (match["end"] - F.length(value)).alias("start"),
            F.lit(rank).alias("rank"),
            match["end"].alias("end"),
            match["start"].alias("match_start"),
            *(
                F.lit(getattr(rule, name)).alias(name)
                for name in ("kind", "role", "strong")
            ),
        )

    def locate_values(values: Column) -> Column:
        spans = F.zip_with(
            values,
            let(F.regexp_extract_all(text, pattern, 0), locate_matches),
            build_span,
        )
        valid_spans = F.filter(
            spans, lambda span: span["end"] - span["start"] >= rule.min_length
        )
        return F.when(F.size(values) > 0, valid_spans).otherwise(F.array())

    has_hint = reduce(or_, map(text.contains, rule.hints))
    return F.when(
        has_hint, let(F.regexp_extract_all(text, pattern, 1), locate_values)
    ).otherwise(F.array())


def _find_candidates(docs: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return the distinct rule matches per document `key`, each with its `scope` start offset.

    Matches in configuration also get a `section` start offset: that of the preceding header, whose
    settings may span blank lines, or otherwise that of the enclosing settings block.
    """
    text = F.col("text")
    matches = F.concat(
        *(_match_spans(text, rule, rank) for rank, rule in enumerate(rules))
    )

    def add_layout_markers(spans: Column) -> Column:
        layout_rules = (
            _SCOPE_END,
            _DASH_SEPARATOR,
            _SECTION_HEADER,
            _ANY_SETTING,
            _SETTINGS_BLOCK,
        )
        markers = (_match_spans(text, rule, -1) for rule in layout_rules)
        return F.when(F.size(spans) > 0, F.concat(spans, *markers))

    def apply_running_window(agg_expr: str) -> str:
        return f"{agg_expr} OVER (PARTITION BY key ORDER BY start)"

    def get_last_offset(mark: DetectionRule, offset_col: str) -> str:
        return apply_running_window(
            f"max(if(rank < 0 AND role = '{mark.role}', {offset_col}, -1))"
        )

    section_expr = """CASE
        WHEN heading > dashes AND (is_setting OR heading > scope) THEN heading
        WHEN in_run THEN settings
    END"""
    layout_cols = named(
        scope=get_last_offset(_SCOPE_END, "start"),
        dashes=get_last_offset(_DASH_SEPARATOR, "start"),
        heading=get_last_offset(_SECTION_HEADER, "start"),
        settings=get_last_offset(_SETTINGS_BLOCK, "start"),
        in_run=f"start < {get_last_offset(_SETTINGS_BLOCK, 'end')}",
        is_setting=f"start < {get_last_offset(_ANY_SETTING, 'end')}",
    )
    return (
        docs.select(row_key(), text_or_empty().alias("text"))
        .select("key", F.inline(let(matches, add_layout_markers)))
        .distinct()
        .select("*", *layout_cols)
        .where("rank >= 0")
        .withColumn("section", F.expr(section_expr))
        .drop("dashes", "heading", "settings", "in_run", "is_setting")
    )


def _link_within_sections(candidates: DataFrame) -> DataFrame:
    """Return weak matches that have a non-overlapping complementary match in the same section."""

    def has_disjoint_match(condition: str) -> str:
        window = "OVER (PARTITION BY key, section)"
        has_preceding = f"min(if({condition}, end, NULL)) {window} <= start"
        return f"{has_preceding} OR max(if({condition}, start, NULL)) {window} >= end"

    is_secret = f"role = '{SECRET}'"
    complete_expr = f"if({is_secret}, {has_disjoint_match(f'NOT {is_secret}')}, {has_disjoint_match(is_secret)}) AS complete"
    flagged = candidates.where("section IS NOT NULL").selectExpr("*", complete_expr)
    return flagged.where("complete AND NOT strong").drop("complete")


def _linked(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match within `reach` code points in the same scope.

    The interval join uses fixed-width bins as a join key, so each match is compared only with its
    neighbours, even in a document full of credentials.
    """
    bin_size = max(reach, 1)

    def explode_bins(start: str, end: str) -> str:
        return f"explode(sequence(({start}) DIV {bin_size}, ({end}) DIV {bin_size})) AS cell"

    weak = (
        candidates.where("NOT strong")
        .selectExpr("*", explode_bins("start", "end"))
        .alias("weak")
    )
    near = candidates.selectExpr(
        "*", explode_bins(f"start - {reach}", f"end + {reach}")
    ).alias("near")
    join_condition = f"""
        weak.key = near.key AND weak.scope = near.scope AND weak.cell = near.cell
        AND (weak.role = '{SECRET}') = (near.role != '{SECRET}')
        AND greatest(near.start - weak.end, weak.start - near.end) BETWEEN 0 AND {reach}
    """
    return weak.join(near, F.expr(join_condition), "left_semi").drop("cell")


def _select_findings(
    docs: DataFrame, rules: Sequence[DetectionRule], reach: int
) -> DataFrame:
    """Return strong matches, plus linked weak matches whose exact span no earlier rule reported."""
    candidates = materialize_as_parquet(
        _find_candidates(docs, rules), "credential-parts"
    )
    min_rank_expr = "min(rank) OVER (PARTITION BY key, start, end) AS earliest"
    weak_findings = (
        _linked(candidates, reach)
        .unionByName(_link_within_sections(candidates))
        .distinct()
    )
    findings = candidates.where("strong").unionByName(weak_findings)
    return (
        findings.selectExpr("*", min_rank_expr)
        .where("strong OR rank = earliest")
        .drop("earliest")
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = 256,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` array column with each finding's `kind`, `start`, `end` and `strong` flag.

    Offsets are zero-based and measured in code points; `end` is exclusive. Findings are sorted by
    start, then rule order, and findings from different rules may overlap. Null, empty or clean
    text gets an empty array. Duplicate rows get the same array.

    A finding covers the value that `redact_secrets` would redact. With `whole_matches`, a strong
    finding covers the full regex match, so an assignment starts at its name.
    """
    findings = _select_findings(docs, rules, reach)
    if whole_matches:
        findings = findings.withColumn(
            "start", F.expr("if(strong, match_start, start)")
        )
    sorted_expr = "sort_array(collect_list(struct(start, rank, end, kind, strong)))"
    secrets_expr = (
        f"transform({sorted_expr}, s -> struct(s.kind, s.start, s.end, s.strong))"
    )
    secrets_per_doc = findings.groupBy("key").agg(*named(secrets=secrets_expr))
    joined = join_results(docs, materialize_as_parquet(secrets_per_doc, "secrets"))
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))


def _compute_unredacted_spans(findings: DataFrame) -> DataFrame:
    """Return, per `key`, the `gaps` before merged findings and the trailing text offset, `rest`."""
    preceding_frame = (
        "ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    gap_expr = "if(covered >= start, NULL, struct(coalesce(covered, 0) AS start, start AS end))"
    return (
        findings.selectExpr(
            "*", f"max(end) OVER (PARTITION BY key {preceding_frame}) AS covered"
        )
        .groupBy("key")
        .agg(*named(gaps=f"sort_array(collect_list({gap_expr}))", rest="max(end)"))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = 256,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace findings in `text` with `mark`, merging those that overlap or are adjacent.

    All rows and columns are preserved. Text without findings, including null, is left unchanged.
    """

    def redact_text(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32"
            )

        segments = F.transform(
            "gaps", lambda gap: decode_slice(gap["start"], gap["end"])
        )
        tail = decode_slice(F.col("rest"), (F.length(utf32_text) / 4).cast("int"))
        return F.array_join(F.array_append(segments, tail), mark)

    # UTF-32 uses four bytes per code point, so slicing by offset does not need to scan the text.
    redacted = let(F.encode(text_or_empty("row.text"), "UTF-32"), redact_text)
    text = F.when(F.col("rest").isNotNull(), redacted).otherwise(F.col("row.text"))
    gaps = materialize_as_parquet(
        _compute_unredacted_spans(_select_findings(docs, rules, reach)), "secret-gaps"
    )
    joined = join_summary(to_keyed_rows(docs), gaps, ["key"], "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
