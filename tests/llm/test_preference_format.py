"""The chat turns are made up for the test."""

from __future__ import annotations

from leaselens.llm.preference_format import TURN_END, TURN_START, format_preferences, gather_turns

PAIRS = "pair_id long, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>"


def test_prompt_and_masks(spark):
    start = [("system", "be kind"), ("user", "hi"), ("assistant", "hello")]
    rows = [(1, [*start, ("user", "ünd?"), ("assistant", "yes 😀"), ("user", "ok"), ("assistant", "")], [*start, ("user", "ünd?"), ("assistant", "no")]),
            (2, start, start), (3, start, start[:2]), (4, None, start), (5, [], None), (6, [(None, None)], [("user", None)])]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, PAIRS)).collect()}
    turn = lambda t: f"{TURN_START}{t[0] or ''}\n{t[1] or ''}{TURN_END}"
    for i, chosen, rejected in rows:
        chosen, rejected = chosen or [], rejected or []
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        r = got[i]
        assert (r.n_prompt_turns, r.prompt) == (n, "".join(map(turn, chosen[:n])))
        for text, ranges, turns in ((r.chosen, r.chosen_mask, chosen[n:]), (r.rejected, r.rejected_mask, rejected[n:])):
            assert text == "".join(map(turn, turns))
            assert [text[m.start:m.start + m.length] for m in ranges] == [t[1] + TURN_END for t in turns if t[0] == "assistant"]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], None: [(None, None)]}


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], PAIRS)).count() == 0
