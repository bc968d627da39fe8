"""Preference pairs as one prompt and two masked completions, in DataFrame functions only.

The turns that a chosen and a rejected conversation have in common at their start are rendered
once, as the prompt. The rest of each is a completion; its mask lists the character ranges to
train on, which are the assistant's turns with their end marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row per turn: an array of ``role, text`` in the order of ``turn``.
    Repeated rows count once; turns with equal numbers follow in the order of role and text."""
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def rendered(turns: str) -> str:
    """Each turn as its opening, its text and end mark, and whether it is trained on."""
    return f"""transform({turns}, t -> struct(concat('{TURN_START}', coalesce(t.role, ''), '{ROLE_END}') AS head,
        concat(coalesce(t.text, ''), '{TURN_END}') AS body, coalesce(t.role = '{TRAINED_ROLE}', false) AS trained))"""


def joined(turns: str) -> str:
    return f"array_join(transform({rendered(turns)}, t -> concat(t.head, t.body)), '')"


def mask(turns: str) -> str:
    """Ranges ``start, length`` of the trained characters of the rendered turns."""
    return f"""aggregate({rendered(turns)},
        struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS ranges),
        (a, t) -> struct(a.at + length(t.head) + length(t.body) AS at,
            IF(t.trained, array_append(a.ranges, struct(a.at + length(t.head) AS start, length(t.body) AS length)), a.ranges) AS ranges),
        a -> a.ranges)"""


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs(pair_id, chosen, rejected)``, two arrays of ``role, text``, as ``pair_id,
    n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask``.

    A null conversation has no turns, null roles and texts are empty. Where one conversation
    begins with the whole other one, the shorter has an empty completion. Repeated pairs are
    all kept; other columns are ignored.
    """
    turns = pairs.select("pair_id", *[F.expr(f"coalesce({c}, CAST(array() AS array<struct<role: string, text: string>>)) AS {c}_turns")
                                      for c in ("chosen", "rejected")])
    # The first place where the turns differ; beyond the end of one, its turn is null.
    differs = "array_position(zip_with(chosen_turns, rejected_turns, (a, b) -> a <=> b), false)"
    split = turns.withColumn("n_prompt_turns", F.expr(f"CAST(IF({differs} = 0, size(chosen_turns), {differs} - 1) AS INT)"))
    rest = lambda c: f"slice({c}_turns, n_prompt_turns + 1, size({c}_turns))"
    return split.selectExpr(
        "pair_id", "n_prompt_turns", f"{joined('slice(chosen_turns, 1, n_prompt_turns)')} AS prompt",
        f"{joined(rest('chosen'))} AS chosen", f"{mask(rest('chosen'))} AS chosen_mask",
        f"{joined(rest('rejected'))} AS rejected", f"{mask(rest('rejected'))} AS rejected_mask")
