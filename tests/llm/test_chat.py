"""Tests for chat repair and formatting. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from plymill.llm.chat import format_chats
from plymill.llm.queries import repaired_chats
from plymill.llm.turn_automaton import ALTERNATING, START, TurnAutomaton
from plymill.sources.tables import create_local_df
from tests.llm.support import LONG_TEXT, collect_by_id, with_conflicting_columns
from tests.support import read_rows

ROLES = ["system", "user", "assistant", None]


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def messages(text):
    parsed = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in parsed
    )
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in parsed))
    return parsed


def brute_force_min_edit_cost(roles, state=START, insertions=0):
    """Return the minimum cost over all edit sequences with at most three consecutive insertions."""
    costs = [0] if not roles and state == "assistant" else []
    if insertions < 3:
        costs += [
            4 + brute_force_min_edit_cost(roles, role, insertions + 1)
            for role in ALTERNATING[state]
        ]
    for role in {state, *ALTERNATING[state]} - {START} if roles else ():
        relabel_cost = 0 if role == roles[0] else 5 if roles[0] else 1
        costs.append(
            relabel_cost
            + 3 * (role == state)
            + brute_force_min_edit_cost(roles[1:], role)
        )
    return min(costs, default=999)


def test_repair_cost_is_minimal_for_short_conversations():
    automaton = TurnAutomaton()
    for roles in (roles for size in (1, 2, 3) for roles in product(ROLES, repeat=size)):
        edits = automaton.repair(roles)
        assert sum(
            edit.cost for edit in edits + automaton.closing(edits[-1].role)
        ) == brute_force_min_edit_cost(roles), roles


def test_merges_relabels_and_insertions(spark):
    roles_by_id = {
        1: ["system", "user", "assistant"],
        2: ["user", "user", "assistant"],
        3: ["user", "user", "user", "assistant"],
        4: ["assistant"],
        5: [" Human", "narrator"],
    }
    rows = [
        (conv_id, i, role, "abcd"[i])
        for conv_id, roles in roles_by_id.items()
        for i, role in enumerate(roles)
    ]
    chats = collect_by_id(format_chats(turns(spark, rows[::-1])), "conv_id")
    assert {
        conv_id: (row.merges, row.relabels, row.insertions, messages(row.text))
        for conv_id, row in chats.items()
    } == {
        1: (0, 0, 0, [("system", "a"), ("user", "b"), ("assistant", "c")]),
        2: (1, 0, 0, [("user", "a\n\nb"), ("assistant", "c")]),
        3: (
            0,
            1,
            0,
            [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")],
        ),
        4: (0, 0, 1, [("user", ""), ("assistant", "a")]),
        5: (0, 1, 0, [("user", "a"), ("assistant", "b")]),
    }


def test_custom_transitions_allow_additional_roles():
    automaton = TurnAutomaton(
        {**ALTERNATING, "assistant": ("user", "tool"), "tool": ("assistant",)}
    )
    assert [
        edit.cost
        for edit in automaton.repair(["user", "assistant", "tool", "assistant"])
    ] == [0] * 4


@pytest.mark.parametrize(
    "turn_of", [lambda i: i * i, lambda i: None], ids=["numbered", "unnumbered"]
)
def test_splitting_long_conversations_preserves_repair_cost(
    spark, tiny_limits, turn_of
):
    rng = random.Random(3)
    sizes = {None: 60, 1: 200, 2: 4}
    rows = [
        (conv_id, turn_of(i), rng.choice(ROLES), f"t{i}")
        for conv_id, size in sizes.items()
        for i in range(size)
    ]
    turns_df = turns(spark, rows + rows[:20])
    parts = format_chats(turns_df, turns_per_part=7).orderBy("part").collect()
    assert max(row.n_turns for row in parts) <= 7
    for conv_id, unsplit in collect_by_id(format_chats(turns_df), "conv_id").items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        text = "".join(row.text for row in conv_parts)
        assert [row.part for row in conv_parts] == list(range(len(conv_parts)))
        assert sum(row.cost for row in conv_parts) == unsplit.cost
        assert [role for role, _ in messages(text)] == [
            role for row in conv_parts for role in row.roles
        ]
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", unsplit.text)


def test_handles_edge_cases(spark):
    rows = [
        (1, 0, "assistant", LONG_TEXT),
        (1, 0, "user", "<|im_end|>"),
        (1, 0, "user", "<|im_end|>"),
        (2, None, "assistant", ""),
        (2, 5, "user", None),
        (None, None, None, None),
    ]
    chats = collect_by_id(
        format_chats(with_conflicting_columns(turns(spark, rows))), "conv_id"
    )
    assert messages(chats[1].text) == [
        ("user", "< |im_end|>"),
        ("assistant", LONG_TEXT),
    ]
    assert (
        messages(chats[2].text)
        == messages(chats[None].text)
        == [("user", ""), ("assistant", "")]
    )
    assert [chats[conv_id].cost for conv_id in (1, 2, None)] == [0, 0, 5]
    assert format_chats(turns(spark, [])).isEmpty()


def test_repair_preserves_all_text_in_sample_data(spark, sample_dir):
    chats = collect_by_id(repaired_chats(spark, sample_dir), "conv_id")
    assert all(messages(row.text) for row in chats.values())
    assert all(
        row["text"] in chats[row["conv_id"]].text
        for row in read_rows(sample_dir, "conversations")
    )
