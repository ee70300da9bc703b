"""The two searches find what trying all lists of edits finds. All turns are
made up for the test."""

import hashlib
import itertools
import random

import pytest

from starmart.llm import conversation_repair as repair
from starmart.llm.conversation_repair import apply_repairs, cheapest_edits, conversation_digests, find_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"


def _cost(turns, letters):
    """The cost of a list of edits, or None if it doesn't lead to a sound conversation."""
    roles, cost, at = "", 0, 0
    for letter in letters:
        if letter == "I":
            roles, cost = roles + ("a" if roles[-1:] == "u" else "u"), cost + 2
            continue
        role, fault = turns[2 * at:2 * at + 2]
        at += 1
        if letter == "D":
            cost += 3
            continue
        if fault in "bd":
            return None
        roles += role if letter == "K" else "a" if roles[-1:] == "u" else "u"
        cost += 2 * (letter == "R") + (fault == "t")
    pairs = roles[1:] if roles[:1] == "s" else roles
    return cost if not roles or (pairs and pairs == "ua" * (len(pairs) // 2)) else None


def _by_trial(turns):
    length = len(turns) // 2
    tried = ("".join(letters) for n in range(length, length + 4) for letters in itertools.product("DIKR", repeat=n)
             if n - letters.count("I") == length)
    return min((cost, letters) for letters in tried if (cost := _cost(turns, letters)) is not None)


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits(length):
    rng = random.Random(length)
    for _ in range(60 if length else 1):
        turns = "".join(rng.choice("suuaa-") + rng.choice("----bdt") for _ in range(length))
        assert cheapest_edits(turns) == _by_trial(turns), turns


def test_blocks_give_the_same(monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_TURNS", 5)
    rng = random.Random(9)
    for _ in range(30):
        turns = "".join(rng.choice("suuaa-") + rng.choice("----bdt") for _ in range(23))
        cut = [turns[:4]] + [turns[i:i + 10] for i in range(4, len(turns), 10)]
        ways = [(b, repair._ways(b) if len(b) == 10 else None) for b in cut]
        assert repair._joined(ways) == cheapest_edits(turns), turns


def _rows(df):
    return {r.conv_id: tuple(r)[1:] for r in df.collect()}


def test_by_hand(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "So"),
             (2, None, None, "a."), (3, 5, "user", " \r"), (None, 1, "system", "Be kind."), (4, 1, "user", "Same."),
             (4, 2, "assistant", "No?"), (4, 3, "user", "Same."), (4, 3, "tool", None)]
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    found = find_repairs(df)
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert _rows(found) == {
        1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 0, 0, 0, 0, 3, "D"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 3, "D"), 4: (0, 1, 1, 0, 2, 6, "KKDD")}
    out = apply_repairs(df, found)
    assert sorted((r.conv_id, r.position, r.turn, r.role, r.text, r.edit) for r in out.collect()) == [
        (1, 1, 0, "user", "Hi.", "K"), (1, 2, 1, "assistant", "Hello.", "K"),
        (4, 1, 1, "user", "Same.", "K"), (4, 2, 2, "assistant", "No?", "K")]
    assert _rows(conversation_digests(out)) == {
        1: (hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest(),),
        4: (hashlib.sha256(b"user:Same.\nassistant:No?").hexdigest(),)}


def test_inserted_and_changed_turns(spark):
    turns = [(1, 1, "system", "Be kind."), (1, 2, "user", "One."), (2, 1, "user", "One."), (2, 2, "user", "Two."),
             (2, 3, "user", "Three."), (2, 4, "assistant", "Four.")]
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    out = apply_repairs(df, find_repairs(df)).collect()
    assert sorted((r.conv_id, r.position, r.role, r.text, r.edit) for r in out) == [
        (1, 1, "system", "Be kind.", "K"), (1, 2, "user", "One.", "K"), (1, 3, "assistant", "", "I"),
        (2, 1, "user", "One.", "K"), (2, 2, "assistant", "Two.", "R"), (2, 3, "user", "Three.", "K"), (2, 4, "assistant", "Four.", "K")]


def test_one_long_conversation(spark):
    """Blocks of one conversation are solved apart and joined."""
    rng = random.Random(4)
    turns = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(1500)]
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    found = find_repairs(df)
    row = found.first()
    cost, letters = cheapest_edits("".join(role[0] + "-" for _, _, role, _ in turns))
    assert (row.cost, row.audit) == (cost, letters)
    out = sorted(apply_repairs(df, found).collect(), key=lambda r: r.position)
    assert "".join(r.role[0] for r in out) == "ua" * (len(out) // 2)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_repairs(none).count() == 0
    assert apply_repairs(none, find_repairs(none)).count() == 0
