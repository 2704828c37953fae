"""Conversation repair against a search over all edits. The chats are made up for these tests."""

import heapq
import random

import pytest

from chatlens.llm import conversation

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def searched(turns):
    """Cost, audit and result of the cheapest repair with the least audit: the cheapest entry of a queue first."""
    seen, rows = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\v\f\r")
        rows.append((role, text, "b" if not core else "d" if (role, text) in seen else "." if core[-1] in ".!?" else "t"))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, state, out = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return [f for *_, f in rows], cost, audit, list(out)
        new = NEXT[state]
        heapq.heappush(queue, (cost + 3, audit + "I", i, new, (*out, (NAMES[new], ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state, out))
            if fault in ".t":
                extra = 3 * (fault == "t")
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, new, (*out, (NAMES[new], text))))
                if role[:1] == new or role[:1] == "s" and not state:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))


def made_up(conversations):
    source = random.Random(11)
    roles, texts = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", "s"], ["Yes.", "No!", "Why", "", " \n", "Fine. "]
    return {c: [(source.choice(roles), source.choice(texts) + source.choice(["", f" {i}?", f" {i}"]))
                for i in range(source.randint(1, 14))] for c in range(conversations)}


@pytest.mark.parametrize("segment", [4096, 3])
def test_equals_a_search_over_all_edits(spark, monkeypatch, segment):
    """Also with conversations in many segments."""
    monkeypatch.setattr(conversation, "SEGMENT", segment)
    chats = made_up(150)
    table = spark.createDataFrame([(c, i, *turn, 1) for c, turns in chats.items() for i, turn in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string, place int")
    rows = conversation.diagnosed(table).cache()
    audits = conversation.audited(rows).cache()
    found = {r["conv_id"]: r for r in audits.collect()}
    result = {}
    for r in conversation.repaired(rows, audits).orderBy("conv_id", "position").collect():
        result.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found.keys() == chats.keys()
    for c, turns in chats.items():
        faults, cost, audit, repaired = searched(turns)
        illegal = sum(x[0][:1] + y[0][:1] not in ("su", "ua", "au") for x, y in zip(turns, turns[1:]))
        assert (found[c]["cost"], found[c]["audit"], found[c]["illegal"]) == (cost, audit, illegal)
        assert [found[c][n] for n in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in "bdt"]
        assert result.get(c, []) == repaired


def test_nulls_and_gaps(spark):
    table = spark.createDataFrame([(1, None, None, None), (1, 4, "user", "Hi."), (1, 7, "assistant", "Hello."), (1, 7, "assistant", "Hello."),
                                   (2, None, "user", "Alone.")], "conv_id long, turn long, role string, text string")
    rows = conversation.diagnosed(table)
    assert [r["fault"] for r in rows.orderBy("conv_id", "place").collect()] == ["b", ".", ".", "d", "."]
    assert sorted((r["conv_id"], r["cost"], r["audit"]) for r in conversation.audited(rows).collect()) == [(1, 8, "DKKD"), (2, 3, "KI")]
    assert sorted(map(tuple, conversation.turn_gaps(table).collect())) == [(1, 2), (2, 0)]


def test_empty_table(spark):
    rows = conversation.diagnosed(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    audits = conversation.audited(rows)
    assert audits.collect() == conversation.repaired(rows, audits).collect() == []
