"""Training examples from conversations of several parties, with built-in functions only.

Each conversation is rendered once per participant, in ChatML. That participant speaks as the
assistant, the others as users under their own names, and only the assistant's turns are trained on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import named
from shopgauge.llm.arrays import prefix_sums
from shopgauge.llm.rows import text_or_empty
from shopgauge.operators.joins import join_summary
from shopgauge.operators.ranks import with_rows_before
from shopgauge.session import materialize_as_parquet

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_TURNS_PER_BAND = 1024
# Turns with one number are sorted in separate runs, by speaker and this many first characters.
_PREFIX_LENGTH = 3


def _escape_turn_markers(text: Column) -> Column:
    """Spaces out any turn marker in a text, so that it cannot open or close a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _render_message(turn: Column) -> Column:
    """One turn as the row's `participant` sees it: a `head`, a `body` and whether it is `own`."""
    speaker = turn["speaker"]
    own = speaker == F.col("participant")
    user = F.concat(
        F.lit("user name="), F.regexp_replace(_escape_turn_markers(speaker), r"\s", "_")
    )
    role = F.when(own, "assistant").when(speaker == SYSTEM, SYSTEM).otherwise(user)
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(TURN_END)).alias("body"),
        own.alias("own"),
    )


def _loss_spans(messages: Column) -> Column:
    def span(message: Column, line_end: Column) -> Column:
        end = line_end - 1
        start = end - F.length(message["body"])
        return F.when(message["own"], F.struct(start.alias("start"), end.alias("end")))

    lengths = F.transform(
        messages, lambda m: F.length(m["head"]) + F.length(m["body"]) + 1
    )
    return F.array_compact(F.zip_with(messages, prefix_sums(lengths), span))


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its `copies`, and the `rank` of the first in its conversation.

    Numbers are ranked first, then prefixes within a number, then turns within a prefix, so that no
    task sorts a whole conversation, even one whose numbers are all the same.
    """
    number = f"coalesce(CAST(BIGINT(said.turn) AS DECIMAL(20)), {1 << 63})"
    place = f"struct(conversation, {number} AS number)"
    run = f"struct({place} AS place, said.turn, said.speaker, left(said.text, {_PREFIX_LENGTH}) AS prefix)"
    counted = turns.groupBy(*named(run=run), "said").agg(*named(copies="count(*)"))
    distinct = materialize_as_parquet(counted, "long-dialogues")
    runs = (
        distinct.groupBy("run")
        .agg(*named(run_rows="sum(copies)"))
        .select("*", "run.place")
    )
    numbers = (
        runs.groupBy("place")
        .agg(*named(value_rows="sum(run_rows)"))
        .select("*", "place.*")
    )
    before = with_rows_before(numbers, ["conversation"], "number", _TURNS_PER_BAND)
    run_start = (
        "rows_before + sum(run_rows) OVER (PARTITION BY place ORDER BY run) - run_rows"
    )
    starts = runs.join(before, "place").select("run", *named(run_start=run_start))
    rank = "run_start + sum(copies) OVER (PARTITION BY run ORDER BY said) - copies"
    return distinct.join(starts, "run").select(
        "run.place.conversation", "said", "copies", *named(rank=rank)
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Every turn with its `part`, and once more in each later part the system turn in force."""
    spanned = f"sequence(rank DIV {part_turns}, (rank + copies - 1) DIV {part_turns})"
    start = f"part * {part_turns}"
    here = (
        f"INT(least(rank + copies, {start} + {part_turns}) - greatest(rank, {start}))"
    )
    cut = materialize_as_parquet(
        _rank_turns(turns)
        .selectExpr("*", f"explode({spanned}) AS part")
        .select("conversation", "part", "said", *named(copies=here)),
        "dialogue-parts",
    )
    earlier = (
        "PARTITION BY conversation ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    carried = (
        cut.groupBy("conversation", "part")
        .agg(*named(prompt=f"max(if(said.speaker = '{SYSTEM}', said, NULL))"))
        .selectExpr(
            "conversation", "part", f"max(prompt) OVER ({earlier} 1 PRECEDING) AS said"
        )
        .where("said IS NOT NULL")
    )
    own = cut.selectExpr(
        "conversation", "part", "explode(array_repeat(said, copies)) AS said"
    )
    return union_by_name([own, carried])


def _collect_dialogues(turns: DataFrame, speaker: str, part_turns: int) -> DataFrame:
    """The `turns` of each part of each conversation, in order."""
    name = F.when(F.trim(text_or_empty(speaker)) == "", UNKNOWN).otherwise(
        text_or_empty(speaker)
    )
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        name.alias("speaker"),
        _escape_turn_markers(text_or_empty()).alias("text"),
    )
    said = turns.select(F.struct("conv_id").alias("conversation"), turn.alias("said"))
    sizes = said.groupBy("conversation").agg(*named(size="count(*)"))
    long = materialize_as_parquet(sizes.where(f"size > {part_turns}"), "dialogue-sizes")
    placed = said.selectExpr("*", "0L AS part")
    if not long.isEmpty():
        short = join_summary(placed, long, ["conversation"], "left_anti")
        placed = union_by_name(
            [
                short,
                _split_conversations(
                    join_summary(said, long, ["conversation"]), part_turns
                ),
            ]
        )
    return (
        placed.selectExpr("conversation.conv_id", "part", "said")
        .groupBy("conv_id", "part")
        .agg(*named(turns="sort_array(collect_list(said))"))
    )


def build_participant_examples(
    turns: DataFrame, speaker: str = "role", part_turns: int = 1024
) -> DataFrame:
    """One example per conversation and `participant`, from rows of `conv_id`, `turn` and `text`.

    An example has the rendered `text`, its `n_turns`, and its mask as `loss_spans`: the `start`
    and exclusive `end`, in code points, of each of the participant's turns with its end marker.

    No row holds an unbounded conversation. Each `part`, counted from 0, has `part_turns`
    consecutive turns, however they are numbered, and is rendered for everyone who speaks in it.
    Ahead of them it repeats the latest system turn of the parts before, which `n_turns` includes.

    The speaker "system" keeps that role and is no participant, so a part with nobody else gives
    no example. A null or blank speaker is "unknown", and a null text is empty. Turns without a
    number come last. Equal numbers are ordered by speaker, then text; repeated rows are all
    rendered. Rows without a `conv_id` form one conversation. Other columns are ignored.
    """
    speakers = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    views = (
        _collect_dialogues(turns, speaker, part_turns)
        .withColumn("participant", F.explode(speakers))
        .withColumn("messages", F.transform("turns", _render_message))
    )
    lines = F.transform(
        "messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))
    )
    return views.select(
        "conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )
