"""Repaired conversations against an exhaustive search over all edits.

The conversations are made up for the tests."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from ordermart.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, lang string"


def first_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "none")
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least cost and, of its audits, the one that sorts first with the repaired turns."""
    faults, best = first_faults(turns), (10**9, "", [])

    def search(k, cost, audit, kept):
        nonlocal best
        if cost > best[0] or not re.fullmatch(r"s?(ua)*u?", "".join(role[:1] for role, _ in kept)):
            return
        if k == len(turns) and re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            best = min(best, (cost, audit, kept))
        for role in ("user", "assistant"):
            search(k, cost + 5, audit + "I", [*kept, (role, "")])
        if k < len(turns):
            search(k + 1, cost + 2, audit + "D", kept)
            if faults[k] in ("none", "truncated"):
                more = cost + 5 * (faults[k] == "truncated")
                search(k + 1, more, audit + "K", [*kept, turns[k]])
                for role in ("user", "assistant"):
                    search(k + 1, more + 1, audit + "R", [*kept, (role, turns[k][1])])

    best = (2 * len(turns), "D" * len(turns), [])
    search(0, 0, "", [])
    return best


def results(turns):
    summary, repaired = conversations.repair(turns)
    digests = {row.start: row.sha256 for row in conversations.digests(repaired).collect()}
    return {row.conv_id: (row, digests.get(row.start, sha256().hexdigest())) for row in summary.collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    random, rows, want = Random(5), [], {}
    texts = ["Yes.", "No!", "well", " ", "", "So it is? \n", "Yes."]
    for conv_id in range(150):
        turns = [(random.choice(["system", "user", "user", "assistant", "assistant", "tool"]), random.choice(texts)) for _ in range(random.randint(1, 5))]
        numbers = sorted(random.sample(range(9), len(turns)))
        rows += [(conv_id, number, *turn, "en") for number, turn in zip(numbers, turns)]
        want[conv_id] = turns, numbers
    found = results(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert found.keys() == want.keys()
    for conv_id, (turns, numbers) in want.items():
        row, digest = found[conv_id]
        cost, audit, kept = cheapest(turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert digest == sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        faults = first_faults(turns)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == numbers[-1] - numbers[0] + 1 - len(numbers)


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi.", None), (1, None, "user", "Hi.", None), (None, 3, None, None, None), (2, 7, None, "Hello.", None)]
    found = results(spark.createDataFrame(rows, COLUMNS))
    assert (found[1][0].gaps, found[1][0].duplicate, found[1][0].audit) == (0, 1, "DD")
    assert (found[None][0].blank, found[None][0].audit) == (1, "D")
    assert (found[2][0].cost, found[2][0].audit) == (2, "D")
    assert results(spark.createDataFrame([], COLUMNS)) == {}


def test_a_long_conversation_in_many_parts(spark):
    n = 3 * conversations.PART + 17
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.", None) for k in range(n)]
    row, digest = results(spark.createDataFrame(rows, COLUMNS).repartition(4))[1]
    assert (row.cost, row.illegal, row.audit.count("K")) == (2, 0, n - 1)


@pytest.mark.parametrize("place, letter", [*product(range(4), range(16))])
def test_states_agree_with_a_single_edit(place, letter):
    cost, edit = conversations.step_back(letter, conversations.END)[place]
    assert cost <= conversations.DELETE + conversations.END[place][0] and edit in "DIKR"
