"""Build training examples from multi-speaker dialogues, one per participant's perspective.

Each participant is rendered in turn as the assistant, with all others as named users. The loss mask
covers that participant's turns, so each turn is a training target exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    floor,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from cabflow.llm.rows import salted_join, text_or_empty
from cabflow.operators.sequences import Sequences, group_sum, position
from cabflow.runtime import store

UNKNOWN_SPEAKER = "unknown"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn, which consists of a role line followed by the content."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def __post_init__(self) -> None:
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError("A marker needs at least two characters")

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns_df: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    context_turns: int | None = None,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    Turns are ordered by ``turn`` (nulls last), then speaker and text. Duplicate rows are kept. A
    null text is treated as empty, a null speaker becomes :data:`UNKNOWN_SPEAKER`, and rows with a
    null ``conv_id`` form one dialogue. A dialogue with only system turns is rendered once, with a
    null perspective and no loss spans. Texts are never truncated, extra columns are ignored
    regardless of their names, and empty input produces no rows.

    Args:
        turns_df: rows of ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``.
        system_speaker: the speaker whose turns are instructions. Not counted as a participant.
        max_turns: longer dialogues are split into parts, so that no row or task has to hold a whole
            dialogue. Concatenating a perspective's parts in order gives the full rendering.
        context_turns: if set, each part is instead a standalone training example for the
            participants who speak in it. It is prefixed with the first part's system turns and this
            many preceding turns, in their original order. Repeated turns are excluded from the loss.

    Returns:
        ``conv_id``, zero-based ``part``, ``perspective``, ``text``, ``turn_mask`` (one flag per
        turn), ``loss_spans`` and ``loss_chars``. A span is a zero-based, half-open character range
        within its part that covers an assistant turn's content and closing marker.
    """
    if (context_turns or 0) < 0:
        raise ValueError(f"context_turns must not be negative, but is {context_turns}")
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty(),
    )
    dialogues = Sequences.of(
        normalized_df, ["conv_id"], ["unnumbered", "turn", "speaker", "text"]
    )
    turn_pos = col("place")
    num_turns = col("total")
    context_end = turn_pos
    if context_turns is not None:
        is_system_prompt = (col("speaker") == system_speaker) & (turn_pos <= max_turns)
        context_end = least(
            num_turns, when(~is_system_prompt, turn_pos + context_turns)
        )
    first_part, last_part = (
        floor((pos - 1) / max_turns) for pos in (turn_pos, context_end)
    )
    turn_struct = struct(
        "place", "speaker", "text", (col("part") > first_part).alias("repeated")
    )
    parts_df = (
        dialogues.scan(place=position(), total=group_sum(lit(1)))
        .rows.withColumn("part", explode(sequence(first_part, last_part)))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    speakers = F.filter("turns", lambda turn: ~turn.repeated).speaker
    participants = array_remove(array_distinct(speakers), system_speaker)
    if context_turns is not None:
        perspectives_df = parts_df.withColumn(
            "perspective", explode_outer(participants)
        )
    else:
        perspectives_df = _expand_perspectives(
            parts_df.withColumn("present", participants), cut=bool(dialogues.pieces)
        )
    rendered_df = perspectives_df.withColumn(
        "turns",
        transform("turns", lambda turn: _render_turn(turn, system_speaker, template)),
    )
    lines = transform("turns", lambda turn: concat(turn.header, turn.body, lit("\n")))
    examples_df = rendered_df.select(
        "conv_id",
        "part",
        "perspective",
        array_join(lines, "").alias("text"),
        col("turns.learned").alias("turn_mask"),
        _compute_loss_spans(col("turns")).alias("loss_spans"),
    )
    loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return examples_df.withColumn("loss_chars", loss_chars)


def _expand_perspectives(parts_df: DataFrame, cut: bool) -> DataFrame:
    """Emit each part once per ``perspective`` that is ``present`` in any part of its dialogue.

    A dialogue's parts are already in one partition, unless it was large enough to be split (``cut``).
    """
    if not cut:
        participants = flatten(
            collect_list("present").over(Window.partitionBy("conv_id"))
        )
        with_participants_df = parts_df.withColumn(
            "present", array_distinct(participants)
        )
        return with_participants_df.withColumn("perspective", explode_outer("present"))
    parts_df = store(parts_df.withColumn("dialogue", struct("conv_id")))
    participants = parts_df.select(
        "dialogue", explode("present").alias("perspective")
    ).distinct()
    return salted_join(parts_df, participants, ["dialogue"], ["part"])


def _render_turn(turn: Column, system_speaker: str, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    name = regexp_replace(template.defused(turn.speaker), r"\s", "_")
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == system_speaker, "system")
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        concat(lit(template.opening), role, lit("\n")).alias("header"),
        concat(template.defused(turn.text), lit(template.closing)).alias("body"),
        (is_assistant & ~turn.repeated).alias("learned"),
    )


def _compute_loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.chars + length(turn.header)
        end = start + length(turn.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.learned, appended).otherwise(acc.spans)
        return struct((end + 1).alias("chars"), spans.alias("spans"))

    initial = struct(
        lit(0).cast("bigint").alias("chars"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial, add_turn, lambda acc: acc.spans)
