"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re

from parcelstar.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conv string, repeated int"
WHITE = " \t\n\v\f\r"


def _expected(turns):
    """The report of one conversation: the least of the costs and letters of every possible sequence of edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    turns = [(n, r or " ", t or " ") for n, r, t in turns]
    faults = []
    for i, (_, role, text) in enumerate(turns):
        words = text.rstrip(WHITE)
        seen = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not words else "duplicate" if seen else "" if words[-1] in ".!?" else "truncated")

    def best(i, last):
        """Cost, letters and lines from turn ``i`` on, when the repaired turns end in ``last`` so far."""
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}

        def add(cost, letter, line, rest):
            found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if i < len(turns):
            _, role, text = turns[i]
            add(2, "D", (), best(i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                if role[0] in follows:
                    add(more, "K", (f"{role}:{text}",), best(i + 1, role[0]))
                add(more + 1, "R", (f"{name[follows[-1]]}:{text}",), best(i + 1, follows[-1]))
        if (i, last) not in inserted:
            inserted.add((i, last))
            add(5, "I", (f"{name[follows[-1]]}:",), best(i, follows[-1]))
            inserted.discard((i, last))
        return min(found, default=(10**6, "", ()))

    inserted = set()
    cost, audit, lines = best(0, "")
    numbers = [n for n, _, _ in turns if n is not None]
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }, lines


def _made_up(rng, n):
    """Made-up turns with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "it breaks", "", " \n", None, "Fine. ", "a b c."]
    roles = rng.choice([["user"], ["user", "assistant"], ["system", "user", "assistant", None, "tool"]])
    return [
        (rng.choice([None, *range(n + 2)]) if rng.random() < 0.2 else i, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{i}.")
        for i in range(n)
    ]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    made = {c: _made_up(rng, rng.randint(1, 5)) for c in range(300)}
    rows = [(c, *turn, "x", 1) for c, turns in made.items() for turn in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r.asDict() for r in conversations.report(df).collect()}
    repaired = {}
    for r in conversations.repair(df).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert found.keys() == made.keys()
    for c, turns in made.items():
        expected, lines = _expected(turns)
        assert found[c] == {"conv_id": c, **expected}, turns
        assert repaired.get(c, []) == list(lines)


def test_inserts_where_deleting_costs_more(spark):
    rows = [(1, 0, "user", "Hello.", "x", 1), (2, 0, "assistant", "Hello.", "x", 1), (2, 1, "user", "Bye.", "x", 1)]
    costs = conversations.Costs(rerole=9, delete=9, insert=1)
    found = conversations.report(spark.createDataFrame(rows, SCHEMA), costs=costs).collect()
    assert {r["conv_id"]: (r["audit"], r["cost"]) for r in found} == {1: ("KI", 1), 2: ("IKKI", 2)}


def test_long_conversations_settle_as_they_go(spark):
    roles = ["user", "assistant"]
    talk = conversations.Conversation(conversations.Costs())
    audit, most = [], 0
    for i in range(20_000):
        audit += [edit for edit, _, _ in talk.add(i, roles[i % 2] if i % 50 else "user", f"{i}.", False)]
        most = max(most, len(talk.open))
    audit += [edit for edit, _, _ in talk.finish()]
    assert most < 60 and len(audit) == 20_000 and re.fullmatch("[KDR]+", "".join(audit))
    # Turns of one role only stay open to the end, since the last of them decides on the first.
    talk = conversations.Conversation(conversations.Costs())
    audit = [edit for i in range(20_001) for edit, _, _ in talk.add(i, "user", f"{i}.", False)]
    audit += [edit for edit, _, _ in talk.finish()]
    assert "".join(audit) == "D" + "KR" * 10_000


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.report(empty).count() == 0 and conversations.repair(empty).count() == 0
    nothing = spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA)
    (row,) = conversations.report(nothing).collect()
    assert (row["conv_id"], row["audit"], row["gaps"], row["blank"]) == (None, "D", 0, 1)
