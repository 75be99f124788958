"""Repaired conversations against a plain search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from clickcast.llm import conversation_repair
from clickcast.llm.conversation_repair import EditCosts, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
FITS = {"": "su", "s": "u", "u": "a", "a": "u"}  # what may follow: nothing yet, system, user, assistant


def by_hand(turns, costs):
    """The expected row (without the id) of one conversation: ``turns`` in order, each (number, role, text)."""
    seen, rows, counts = set(), [], [0, 0, 0]
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
        seen.add((role, text))
        rows.append((role, text, fault))

    @cache
    def best(at, last, inserts):
        """Cheapest (cost, audit, lines) from turn ``at`` on, after a turn with role ``last``."""
        ways = []
        if at == len(rows):
            if last in ("", "a"):
                ways.append((0, "", ()))
        else:
            role, text, fault = rows[at]
            cost, audit, lines = best(at + 1, last, 0)
            ways.append((cost + costs.delete, "D" + audit, lines))
            for new in FITS[last] if fault not in (0, 1) else ():
                cost, audit, lines = best(at + 1, new, 0)
                cost += costs.truncated * (fault == 2)
                if role[:1] == new:
                    ways.append((cost, "K" + audit, (f"{role}:{text}", *lines)))
                elif new != "s":
                    name = {"u": "user", "a": "assistant"}[new]
                    ways.append((cost + costs.rerole, "R" + audit, (f"{name}:{text}", *lines)))
        for new in FITS[last].replace("s", "") if inserts < 3 else ():
            cost, audit, lines = best(at, new, inserts + 1)
            ways.append((cost + costs.insert, "I" + audit, ({"u": "user:", "a": "assistant:"}[new], *lines)))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, lines = best(0, "", 0)
    numbers = {n for n, *_ in turns if n is not None}
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns():
    rng, turns = random.Random(7), []
    roles = ["user", "assistant"] * 4 + ["system", "User", "", None]
    texts = ["Yes.", "No!", "Why?  \n", "so", "", " \t", None, "Fine.", "é.", "a\u0085", "1", "2?", "3.", "4.", "5."]
    for chat in range(120):
        number = rng.randrange(3)
        for _ in range(rng.randrange(1, 12)):
            turns.append((chat, number if rng.random() < 0.95 else None, rng.choice(roles), rng.choice(texts)))
            number += rng.choice((1, 1, 1, 2))
    return turns + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (500, None, None, None)]


def in_order(turns):
    """Turns by conversation, in the order that the operator states; equal numbers only occur where they are null."""
    chats = {}
    for chat, number, role, text in turns:
        chats.setdefault(chat, []).append((number, " " if role is None else role, " " if text is None else text))

    def key(turn):
        number, role, text = turn
        digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
        return (number is not None, number or 0, role, digest)

    return {chat: sorted(own, key=key) for chat, own in chats.items()}


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=1, truncated=1)])
@pytest.mark.parametrize("block", [1000, 2])
def test_repair_is_the_cheapest_of_all(spark, monkeypatch, costs, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    turns = made_up_turns()
    table = spark.createDataFrame([(*turn, "x") for turn in turns], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(table, costs).collect()}
    assert found == {chat: by_hand(own, costs) for chat, own in in_order(turns).items()}


def test_one_long_conversation_is_parsed_in_blocks(spark):
    texts = [(9, i, ("user", "assistant")[i % 2] if i % 97 else "assistant", f"Turn {i}.", None) for i in range(6000)]
    row = repair_conversations(spark.createDataFrame(texts, SCHEMA).repartition(4)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, len(row.audit)) == (0, 0, 0, 0, 6000)
    assert row.cost == row.audit.count("R") + 2 * row.audit.count("D") == 31  # every other of the 62 changed roles is wrong


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
