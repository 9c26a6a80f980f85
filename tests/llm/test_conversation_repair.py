"""Test conversation repair against an exhaustive edit search. All turns and their defects are synthetic."""

import random

import pytest

from barloom.llm.conversation_repair import repair_conversations, build_repair_report
from barloom.llm.repair_paths import DONE, START, EditCosts, EditGraph, min_path_weights
from tests.build import create_df
from tests.compare import assert_results_equal
from tests.llm.plain_repair import reference_repair_report

ROLES = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]


def table(spark, rows):
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return turns_df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in ("piece", "copy", "fault", "cost", "conversation")
        ),
    )


def generate_conversation_rows(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    def generate_text() -> str | None:
        base_text = f"Turn {rng.randrange(10**6)}"
        return rng.choice(
            [
                f"{base_text}.",
                f"{base_text}?\v\n",
                f"{base_text}é!",
                base_text,
                f"{base_text}. ",
                "Yes.",
                " \t",
                None,
            ]
        )

    return [
        (
            conv_id,
            rng.choice([n, n, n, n // 2, None]),
            rng.choice(ROLES),
            generate_text(),
        )
        for n in range(num_turns)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=9, insert=1, truncated=0)]
)
def test_short_conversation_repair_matches_exhaustive_search(spark, costs):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in (None, *range(400))
        for row in generate_conversation_rows(rng, conv_id, rng.randint(1, 4))
    ]
    rows += rows[:3]
    report_df = build_repair_report(repair_conversations(table(spark, rows), costs))
    assert_results_equal(
        report_df, reference_repair_report(rows, costs=costs, exhaustive=True)
    )


def test_chunked_repair_matches_unchunked_repair(spark, tiny_slices, no_broadcasts):
    rng = random.Random(2)
    turn_counts = {
        None: 30,
        0: 150,
        **{conv_id: rng.randint(1, 14) for conv_id in range(1, 120)},
    }
    rows = [
        row
        for conv_id, count in turn_counts.items()
        for row in generate_conversation_rows(rng, conv_id, count)
    ]
    rows += [(500, 3, "user", "Again?")] * 200 + [
        (501, turn, "user", f"Hello {turn}?") for turn in range(61)
    ]
    expected = reference_repair_report(rows)
    turns_df = table(spark, rows)
    chunks_df = repair_conversations(turns_df, piece_rows=4)
    assert chunks_df.selectExpr("max(length(replace(audit, 'I', '')))").first()[0] == 4
    assert_results_equal(build_repair_report(chunks_df), expected)
    assert_results_equal(build_repair_report(repair_conversations(turns_df)), expected)


def test_repairs_conversation_with_known_defects(spark):
    long_text = "Why? " * 1_000_000
    messages = [
        ("system", "Be brief"),
        ("assistant", "Hi."),
        ("assistant", "Hi."),
        ("user", long_text),
        ("assistant", " "),
    ]
    rows = [
        (7, turn, role, text) for turn, (role, text) in zip((0, 2, 2, 3, 6), messages)
    ]
    [chunk] = repair_conversations(table(spark, rows)).collect()
    assert (
        chunk.gaps,
        chunk.blank,
        chunk.duplicate,
        chunk.truncated,
        chunk.illegal,
    ) == (3, 1, 1, 1, 2)
    assert (chunk.cost, chunk.audit) == (11, "KIKDKDI")
    assert [turn.turn for turn in chunk.turns] == [0, None, 2, 3, None]
    assert [turn[:2] for turn in chunk.turns] == [
        messages[0],
        ("user", ""),
        messages[1],
        messages[3],
        ("assistant", ""),
    ]


def test_path_weight_encodes_cost_and_audit_trail():
    layers = EditGraph(EditCosts()).layers("a.", is_last=True)
    assert f"{min_path_weights(layers, DONE)[START]:o}" == "2" + "23".ljust(
        len(layers), "0"
    )


def test_handles_empty_conversations(spark):
    empty_df = repair_conversations(table(spark, []))
    assert build_repair_report(empty_df).count() == 0
    expected_ids_df = create_df(spark, "conv_id long", [(1,), (1,), (None,)])
    assert_results_equal(
        build_repair_report(empty_df, expected_ids_df),
        reference_repair_report([], expected=[1, None]),
    )


def test_short_conversations_are_shuffled_once(spark, capsys):
    turns_df = create_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [(1, 0, "user", "Hi.")] * 2,
    )
    repair_conversations(turns_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
