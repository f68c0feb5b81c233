"""All conversations in this file are synthetic test data."""

from collections import defaultdict

from shopgauge.llm import queries
from shopgauge.llm.chat import TURN_END, build_participant_examples
from tests.llm.support import assert_no_python_udfs, generate_text, sample_rows
from tests.support import sample_tables


def _collect_rotated_examples(spark, turns: list[tuple], **options) -> list:
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    name_collision_df = turns_df.selectExpr("*", "1 AS participant", "2 AS part")
    return build_participant_examples(name_collision_df, **options).collect()


def _get_training_spans(example) -> list[str]:
    spans = [example.text[start:end] for start, end in example.loss_spans]
    assert all(span.endswith(TURN_END) for span in spans)
    return [span.removesuffix(TURN_END) for span in spans]


def test_each_participant_is_the_assistant_once(spark):
    turns = [(1, 3, "Cy", "🙂"), (1, 0, "system", "Be kind."), (1, 1, "Al B", "Hi")]
    turns += [(1, 2, "Bo", "Yo"), (1, 4, "Bo", "Bye")]
    examples = {row.participant: row for row in _collect_rotated_examples(spark, turns)}
    assert {
        name: _get_training_spans(example) for name, example in examples.items()
    } == {
        "Al B": ["Hi"],
        "Bo": ["Yo", "Bye"],
        "Cy": ["🙂"],
    }
    assert examples["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Al_B\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\n🙂<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )


def test_handles_edge_case_turns(spark):
    long_text = generate_text(1, 40_000)
    turns = [
        (1, None, "a", "last"),
        (1, 5, "a", "y"),
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
    ]
    turns += [(1, 6, None, None), (1, -7, " ", long_text), (None, 0, "b", "<|im_end|>")]
    examples = _collect_rotated_examples(spark, turns + [(2, 0, "system", "alone")])
    assert {
        (row.conv_id, row.participant): _get_training_spans(row) for row in examples
    } == {
        (1, "a"): ["x", "x", "y", "last"],
        (1, "unknown"): [long_text, ""],
        (None, "b"): ["<| im_end |>"],
    }
    assert _collect_rotated_examples(spark, []) == []


def test_splits_long_conversations_without_dropping_turns(spark):
    turns = [(1, n, "abc"[n % 3], f"long {n}") for n in range(1000)]
    turns += [(2, None, "ab"[n % 2], f"unnumbered {n}") for n in range(1000)]
    examples = _collect_rotated_examples(spark, turns, part_turns=50)
    assert max(row.n_turns for row in examples) < 150
    assert sorted(
        text for row in examples for text in _get_training_spans(row)
    ) == sorted(t[3] for t in turns)


def test_parts_contain_system_prompt_and_consecutive_turns(spark):
    turn_numbers_by_conv = {
        1: [n * 10**12 for n in range(6)],
        2: [n * 10**12 for n in range(35)],
        3: [n // 12 for n in range(60)],
        None: [0, 1, 2**63 - 1] + [None] * 40,
    }
    turns, expected = [], {}
    for conv_id, turn_numbers in turn_numbers_by_conv.items():
        texts = [f"{n // 2:04}" for n in range(len(turn_numbers))]
        turns += [(conv_id, -1, "system", "Be kind.")]
        turns += [
            (conv_id, number, "a", text) for number, text in zip(turn_numbers, texts)
        ]
        for part in range(len(texts) // 10 + 1):
            expected[conv_id, part] = texts[max(0, 10 * part - 1) : 10 * part + 9]
    examples = _collect_rotated_examples(spark, turns[::-1], part_turns=10)
    assert len(examples) == len(expected)
    assert {
        (row.conv_id, row.part): _get_training_spans(row) for row in examples
    } == expected
    assert all(row.text.rfind("<|im_start|>system\nBe kind.") == 0 for row in examples)


def test_query_loss_spans_cover_each_turn_once_in_order(spark):
    expected = defaultdict(list)
    columns = ("conv_id", "turn", "role", "text")
    for conv_id, _, role, text in sorted(
        sample_rows("sf0.01", "conversations", columns)
    ):
        if role != "system":
            expected[conv_id, role].append(text)
    result_df = queries.chat_perspectives(spark, sample_tables("sf0.01"))
    assert {
        (row.conv_id, row.participant): _get_training_spans(row)
        for row in result_df.collect()
    } == expected
    assert_no_python_udfs(result_df)
