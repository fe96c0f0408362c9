"""Tests for conversation repair. All turns in this file are synthetic test data."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm.repair import repair_conversations
from cabflow.llm.turn_grammar import END_SYMBOL, FAULTS, EditCosts, TurnGrammar
from tests.llm import plain
from tests.llm.made_up import sort_rows, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["tool", "system", "user", "assistant"]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def run_repair_search(rows, grammar):
    """Return the repair cost, audit string and peak search node count for (role, text) pairs."""
    search, labels, peak_nodes = grammar.search(), [], 0
    for (role, _), fault in zip(rows, plain.find_violations(rows)):
        symbol = 4 * (None, *FAULTS).index(fault) + ROLES.index(role)
        labels += search.advance(grammar.moves[symbol])
        peak_nodes = max(peak_nodes, search.nodes)
    labels += search.advance(grammar.moves[END_SYMBOL])
    edits = [edit for label in labels for edit in grammar.steps[label]]
    assert search.nodes == 1
    return (
        sum(edit.cost for edit in edits),
        "".join(edit.edit for edit in edits),
        peak_nodes,
    )


def random_turns(conv_id, count, seed):
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t",
        "again.",
        "cut off",
        *(f"line {n}! " for n in range(3 * count)),
    ]
    roles = [None, "", *ROLES, *ROLES[2:] * 3]
    turn_numbers = [None, *range(-2, count)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts))) for _ in range(count)
    ]


def test_search_matches_reference_for_all_short_conversations():
    grammar = TurnGrammar(EditCosts())
    turn_templates = [*product(ROLES, ["{}.", "{}"]), ("user", " ")]
    for length in range(5):
        for templates in product(turn_templates, repeat=length):
            rows = [(role, text.format(n)) for n, (role, text) in enumerate(templates)]
            assert (
                run_repair_search(rows, grammar)[:2] == plain.min_cost_repair(rows)[:2]
            )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES), st.text("ab. ", max_size=4)), max_size=30
    ),
    st.builds(EditCosts, *(st.integers(min_cost, 7) for min_cost in (0, 0, 1, 0))),
)
def test_search_matches_reference_for_arbitrary_costs(rows, costs):
    assert (
        run_repair_search(rows, TurnGrammar(costs))[:2]
        == plain.min_cost_repair(rows, costs)[:2]
    )


def test_search_memory_is_bounded_for_long_conversation():
    rows = [("system", "Be brief.")]
    rows += [(ROLES[2 + n % 2], f"line {n}.") for n in range(20_000) if n % 50 != 7]
    cost, _, peak_nodes = run_repair_search(rows, TurnGrammar(EditCosts()))
    assert cost == 3 * 400 and peak_nodes < 30


@pytest.mark.parametrize(("count", "opening"), [(20_000, "KRKR"), (20_001, "KIKR")])
def test_last_turn_can_break_tie_between_initial_edits(count, opening):
    rows = [("user", f"line {n}.") for n in range(count)]
    assert run_repair_search(rows, TurnGrammar(EditCosts()))[1].startswith(opening)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "When?"),
        (1, 1, "user", "When?"),
        (1, 4, "user", "And where? "),
        (1, 5, "assistant", " \n"),
        (1, 6, "assistant", "Here"),
    ]
    repairs = repair_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    repaired = [
        (n, role, text)
        for _, n, role, text in sorted(repairs.conversations().collect())
    ]
    assert repaired == [
        (0, "system", "Be brief."),
        (1, "user", "When?"),
        (2, "assistant", ""),
        (3, "user", "And where? "),
        (4, "assistant", "Here"),
    ]
    digest = plain.sha256("\n".join(f"{role}:{text}" for _, role, text in repaired))
    assert repairs.report().collect() == [(1, 2, 1, 1, 1, 3, 14, "KKDIKDK", digest)]
    assert get_physical_plan(repairs.edits).count("Exchange") == 1


def test_report_matches_reference_on_edge_cases(spark, tiny_batches):
    rows = [
        row for n in range(150) for row in random_turns(n or None, 1 + n % 25, seed=n)
    ]
    rows += [
        (500, 0, "user", "雨 " * 300_000 + "."),
        (500, 1, "agent", "No-break space. "),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 piece", "2 edit", "3 place"
    )
    expected_ids_df = spark.createDataFrame([(1,), (900,), (900,)], "conv_id bigint")
    report = repair_conversations(turns_df).report(expected_ids_df).collect()
    assert sort_rows(report) == sort_rows(plain.repair_report(rows, [900]))


def test_chunked_repair_matches_single_pass_reference(
    spark, tight_limits, tiny_batches
):
    rows = (
        random_turns(1, 700, seed=1)
        + random_turns(None, 300, seed=2)
        + random_turns(3, 9, 3)
    )
    rows += [(4, n, "user", f"line {n}.") for n in range(301)] + [
        (5, 0, "user", "same.")
    ] * 250
    rows += [(6, n, "system", "" if n < 240 else f"rule {n}.") for n in range(243)]
    repairs = repair_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    assert not repairs.in_one_run
    assert sort_rows(repairs.report().collect()) == sort_rows(plain.repair_report(rows))


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    repairs = repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert repairs.report().isEmpty() and repairs.conversations().isEmpty()
    with pytest.raises(ValueError):
        EditCosts(insert=0)
