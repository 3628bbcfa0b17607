"""Repair conversation role sequences with minimum-cost edits, and render the conversations for training.

A conversation that is too long for one row is split into parts. For each part, a small matrix holds the
cost from every start state to every end state. These matrices determine the state at each boundary, so the
parts can be repaired independently at the same minimum cost as the whole conversation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.llm.rows import map_rows
from plymill.llm.turn_automaton import START, TurnEdit, TurnAutomaton
from plymill.operators.joins import join_null_safe, join_lookup
from plymill.operators.numbering import number_rows
from plymill.sources.scratch import materialize, staged

TURNS_PER_PART = 5_000

# Other names that chat datasets use for the standard roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}
# Tie-break order for turns with the same turn number.
_ROLE_TIEBREAK_ORDER = ["system", "user", "assistant"]
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role_rank", "tie"]

_RESULT_SCHEMA = """
    conv_id bigint, part int, n_turns int, cost bigint, merges int, relabels int, insertions int,
    roles array<string>, text string
"""


@dataclass(frozen=True)
class ChatTemplate:
    """A template for rendering messages. Defaults to ChatML.

    Attributes:
        joiner: The separator between merged turns.
        escapes: Replacements applied to message content so it cannot be mistaken for template markers.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|", "< |"),)

    def render(
        self,
        edits: Sequence[TurnEdit],
        contents: Sequence[str],
        start_state: str,
        is_last: bool,
    ) -> str:
        """Render one part. Unless ``is_last``, leave its final message open so the next part can merge into it."""
        fragments, is_open = [], start_state != START
        for edit, content in zip(edits, contents, strict=True):
            for role in () if edit.merged else (*edit.inserted, edit.role):
                fragments += [self.closing * is_open, self.opening.format(role=role)]
                is_open = True
            for marker, replacement in self.escapes:
                content = content.replace(marker, replacement)
            fragments += [self.joiner * edit.merged, content]
        return "".join([*fragments, self.closing * is_last])


def format_chats(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair each conversation's role sequence with minimum-cost edits, and render it. No text is lost.

    Turns are ordered by ``turn``, with nulls last. Ties are broken by role (system, user, assistant), then by
    a hash. Rows are deduplicated. Roles are trimmed and lowercased; null or unknown roles are inferred. A null
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.

    Args:
        turns: A DataFrame with the columns ``conv_id``, ``turn``, ``role`` and ``text``.
        turns_per_part: Longer conversations are split into several rows, whose texts concatenate in ``part`` order.

    Returns:
        ``conv_id``, ``part``, ``n_turns``, the ``cost`` and the counts of ``merges``, ``relabels`` and
        ``insertions``, the ``roles`` of the messages that begin in the part, and the rendered ``text``.
    """

    def repair_part(
        conv_id: int | None,
        part: int,
        roles: list,
        contents: list[str],
        start_state: str,
        end_state: str | None,
    ) -> tuple:
        edits = automaton.repair(roles, start_state, end_state)
        closing_edits = [] if end_state else automaton.closing(edits[-1].role)
        return (
            *(
                conv_id,
                part,
                len(edits),
                sum(edit.cost for edit in edits + closing_edits),
            ),
            sum(edit.merged for edit in edits),
            sum(edit.role != role for edit, role in zip(edits, roles, strict=True)),
            sum(len(edit.inserted) for edit in edits) + len(closing_edits),
            [
                role
                for edit in edits + closing_edits
                if not edit.merged
                for role in (*edit.inserted, edit.role)
            ],
            template.render(
                edits + closing_edits,
                contents + [""] * len(closing_edits),
                start_state,
                is_last=end_state is None,
            ),
        )

    turns = _normalize_turns(turns)
    long_convs = (
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    if long_count := long_convs.count():
        short_conv_turns, long_conv_turns = (
            join_lookup(
                turns,
                long_convs.select("conv_id"),
                ["conv_id"],
                how,
                table_rows=long_count,
                key_counts=long_convs,
            )
            for how in ("left_anti", "left_semi")
        )
        parts = _collect_short_conversations(short_conv_turns).union(
            _split_long_conversations(long_conv_turns, automaton, turns_per_part)
        )
    else:
        parts = _collect_short_conversations(turns)
    return map_rows(parts, repair_part, _RESULT_SCHEMA)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    cleaned = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
        F.lower(F.trim("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).replace(ROLE_ALIASES, subset="role")
    role_rank = F.coalesce(
        F.array_position(F.lit(_ROLE_TIEBREAK_ORDER), F.col("role")), F.lit(0)
    )
    return cleaned.withColumns(
        {"role_rank": role_rank, "tie": F.xxhash64(F.to_json(F.struct("role", "text")))}
    )


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "role", "text"))
    ).alias("turns")
    array_cols = F.col("turns.role").alias("roles"), F.col("turns.text").alias(
        "contents"
    )
    return turns.groupBy(*keys).agg(sorted_turns).select(*keys, *array_cols)


def _collect_short_conversations(turns: DataFrame) -> DataFrame:
    state_cols = F.lit(START).alias("entry"), F.lit(None).cast("string").alias("end")
    return _collect_turns(turns, "conv_id").select(
        "conv_id", F.lit(0).alias("part"), "roles", "contents", *state_cols
    )


def _split_long_conversations(
    turns: DataFrame, automaton: TurnAutomaton, turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with the start and end states its repair must use."""

    def compute_cost_matrix(conv_id: int | None, block: int, roles: list) -> tuple:
        return (
            conv_id,
            block,
            [
                list(automaton.crossing_costs(roles, state).items())
                for state in automaton.followers
            ],
        )

    def resolve_boundary_states(conv_id: int | None, blocks: list[dict]) -> tuple:
        blocks.sort(key=lambda block: block["block"])
        cost_matrices = [
            dict(zip(automaton.followers, map(dict, block["costs"]), strict=True))
            for block in blocks
        ]
        states = [START, *automaton.boundaries(cost_matrices)[:-1], None]
        return conv_id, [
            (block["block"], part, states[part], states[part + 1])
            for part, block in enumerate(blocks)
        ]

    with staged(turns.distinct()) as distinct_turns:
        numbered_turns = number_rows(
            distinct_turns, ["conv_id", *_TURN_SORT_COLUMNS], "place"
        )
        turns_with_block = numbered_turns.withColumn(
            "block", F.floor(F.col("place") / turns_per_part)
        )
        blocks = materialize(_collect_turns(turns_with_block, "conv_id", "block"))
    costs_schema = "conv_id bigint, block bigint, costs array<map<string, bigint>>"
    costs = map_rows(blocks.drop("contents"), compute_cost_matrix, costs_schema)
    boundary_states = map_rows(
        costs.groupBy("conv_id").agg(
            F.collect_list(F.struct("block", "costs")).alias("blocks")
        ),
        resolve_boundary_states,
        "conv_id bigint, parts array<struct<block: bigint, part: int, entry: string, end: string>>",
    )
    parts = join_null_safe(
        blocks,
        boundary_states.select("conv_id", F.inline("parts")),
        ["conv_id", "block"],
    )
    return parts.select("conv_id", "part", "roles", "contents", "entry", "end")
