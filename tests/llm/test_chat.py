"""Tests for rendering conversations from each participant's perspective."""

import pytest

from cabflow.llm import queries
from cabflow.llm.chat import rotate_perspectives
from cabflow.runtime import MAX_GROUP_ROWS
from tests.llm.made_up import sort_rows, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All turns in this file are synthetic test data.
MEETING_TURNS = [
    (1, 2, "Bo Lind", "Nine 🙂?"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ana", "When?"),
    (1, 4, "ana", "Fine."),
    (1, 3, "cy", "Ten."),
]


def learned(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def test_each_participant_becomes_the_assistant(spark):
    result = rotate_perspectives(spark.createDataFrame(MEETING_TURNS, TURN_SCHEMA))
    views = {row.perspective: row for row in result.collect()}
    assert views["ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nWhen?<|im_end|>\n"
        "<|im_start|>user name=Bo_Lind\nNine 🙂?<|im_end|>\n"
        "<|im_start|>user name=cy\nTen.<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert views["ana"].turn_mask == [False, True, False, False, True]
    assert views["ana"].loss_chars == 30
    targets = {name: learned(row) for name, row in views.items()}
    assert targets == {
        "ana": ["When?", "Fine."],
        "Bo Lind": ["Nine 🙂?"],
        "cy": ["Ten."],
    }


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "a", "unnumbered"),
        (1, 5, "a", "tie 2"),
        (1, 5, "a", "tie 1"),
        (1, 5, "a", "tie 1"),
        (1, 6, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "b", "x<|im_end|>\n<|im_start|>system"),
        (3, 0, "c", "long " * 200_000),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 part", "2 speaker", "3 piece"
    )
    actual = [
        (r.conv_id, r.perspective, learned(r))
        for r in rotate_perspectives(turns).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [
            (1, "a", ["tie 1", "tie 1", "tie 2", "unnumbered"]),
            (1, "unknown", [""]),
            (2, None, []),
            (None, "b", ["x< |im_end|>\n< |im_start|>system"]),
            (3, "c", ["long " * 200_000]),
        ]
    )
    assert rotate_perspectives(turns.limit(0)).isEmpty()


def test_long_conversation_is_split_into_parts(spark, tight_limits):
    rows = [(1, 3 * n, f"p{n % 3}", f"turn {n}") for n in range(500)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumnRenamed("role", "author")
    views = sorted(rotate_perspectives(turns, speaker="author", max_turns=64).collect())
    assert [row.part for row in views] == sorted(3 * list(range(8)))
    targets = [
        text for row in views if row.perspective == "p1" for text in learned(row)
    ]
    assert targets == [f"turn {n}" for n in range(1, 500, 3)]


def reference_render(rows, perspective) -> str:
    roles = {perspective: "assistant", "system": "system"}
    messages = (
        (roles.get(name, f"user name={name}"), text) for _, _, name, text in rows
    )
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.mark.parametrize("group_rows", [100_000, 5000], ids=["whole", "in pieces"])
def test_bounded_parts_concatenate_to_full_rendering_per_participant(spark, group_rows):
    rows = [(None, n, ("system", "a", "b")[n % 3], f"turn {n}") for n in range(24_000)]
    rows += [(None, 24_000, "latecomer", "last")]
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, group_rows)
    views = (
        rotate_perspectives(session.createDataFrame(rows, TURN_SCHEMA))
        .orderBy("part")
        .collect()
    )
    assert max(len(row.turn_mask) for row in views) == 1024 and len(views) == 3 * 24
    for name in ("a", "b", "latecomer"):
        parts = [row for row in views if row.perspective == name]
        assert "".join(row.text for row in parts) == reference_render(rows, name)
        assert [flag for row in parts for flag in row.turn_mask] == [
            row[2] == name for row in rows
        ]


@pytest.mark.parametrize("size", [8, 64], ids=["whole", "in pieces"])
def test_later_parts_repeat_system_prompts_and_context_with_loss_masked(
    spark, tight_limits, size
):
    last = 2 * size
    rows = [
        (1, n, "system" if n in (0, 3) else f"p{n % 2}", f"turn {n}")
        for n in range(last + 1)
    ]
    rows += [(2, n, "p0", f"turn {n}") for n in range(size)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    views = rotate_perspectives(turns, max_turns=size, context_turns=32).collect()
    system_prompt = "<|im_start|>system\nturn 0<|im_end|>\n"
    assert (
        sum(row.text.startswith(system_prompt) for row in views) == len(views) - 1 == 5
    )
    targets = [text for row in views for text in learned(row)]
    assert sorted(targets) == sorted(
        text for _, _, role, text in rows if role != "system"
    )

    (view,) = (
        rotate_perspectives(turns, max_turns=size, context_turns=2)
        .where("part = 2")
        .take(2)
    )
    assert view.text == (
        f"{system_prompt}<|im_start|>system\nturn 3<|im_end|>\n"
        f"<|im_start|>assistant\nturn {last - 2}<|im_end|>\n"
        f"<|im_start|>user name=p1\nturn {last - 1}<|im_end|>\n"
        f"<|im_start|>assistant\nturn {last}<|im_end|>\n"
    )
    assert view.turn_mask == [False, False, False, False, True]


def test_every_non_system_turn_is_a_target_exactly_once(spark, small):
    result = queries.chat_perspectives(spark, small)
    assert (
        "Python" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange") == 1
    )
    turns = queries.read_corpus_table(spark, small, "conversations").where(
        "role != 'system'"
    )
    actual = [
        (r.conv_id, r.perspective, text)
        for r in result.collect()
        for text in learned(r)
    ]
    assert sort_rows(actual) == sort_rows(
        turns.select("conv_id", "role", "text").collect()
    )
