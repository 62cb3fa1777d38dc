"""Repairs of conversations, against a search that tries edits in order of cost and letters."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from storeflow.llm import conversations

# Chat turns made up for these tests.
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def alternates(initials):
    """Whether more turns can complete these to user and assistant pairs after at most one system turn."""
    pairs = initials.removeprefix("s")
    return pairs == ("ua" * len(pairs))[:len(pairs)]


def cheapest(rows):
    """Cost, letters and result of the first complete repair, trying all edits best first."""
    found, queue, n = faults(rows), [(0, "", 0, "", ())], len(rows)
    while True:
        cost, letters, i, roles, result = heapq.heappop(queue)
        if i == n and (not roles or roles[-1] == "a"):
            return cost, letters, result

        def add(more, letter, at, role=None, text=""):
            after = roles + (role[:1] if role else "")
            if alternates(after):
                heapq.heappush(queue, (cost + more, letters + letter, at, after, result + (((role, text),) if role is not None else ())))

        if not letters.endswith("III"):
            for role in ("user", "assistant"):
                add(3, "I", i, role)
        if i < n:
            (role, text), fault = rows[i], found[i]
            add(4, "D", i + 1)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    add(extra, "K", i + 1, role, text)
                for other in ("user", "assistant"):
                    add(3 + extra, "R", i + 1, other, text)


def random_conversation(rng):
    roles = ["user", "assistant", "system", "user", "assistant", "tool", " ", ""]
    texts = ["Yes.", "No!", "Well", "Really? ", " ", "", "Go on.\n", "two…", "Yes."]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(11)
    given = {i: random_conversation(rng) for i in range(400)}
    rows = [(i, turn * 2, role, text) for i, own in given.items() for turn, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in conversations.repair_reports(
        conversations.edit_steps(spark.createDataFrame(rows, SCHEMA))).collect()}
    for i, own in given.items():
        cost, letters, result = cheapest(own)
        r, kinds = found[i], faults(own)
        assert (r["cost"], r["audit"]) == (cost, letters), own
        assert r["sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in result).encode()).hexdigest(), own
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and r["gaps"] == len(own) - 1


def test_steps_hold_the_repaired_conversation(spark):
    rows = spark.createDataFrame([(5, 3, "assistant", "Fine."), (5, 1, "system", "Be brief."), (5, 2, "assistant", "Hello.")], SCHEMA)
    steps = conversations.edit_steps(rows.withColumn("fault", F.lit(1)).withColumn("place", F.lit("x"))).orderBy("place").collect()
    assert [(s["edit"], s["role"], s["text"], s["turn"]) for s in steps] == [
        ("K", "system", "Be brief.", 1), ("R", "user", "Hello.", 2), ("K", "assistant", "Fine.", 3)]


@pytest.mark.parametrize("length", [40, 25_000])
def test_long_conversations_of_one_role(spark, length):
    """More rows than a weight or a batch holds."""
    rows = spark.range(length).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                      F.concat("id", F.lit(".")).alias("text"))
    found = conversations.repair_reports(conversations.edit_steps(rows)).collect()
    assert len(found) == 1 and found[0]["cost"] == 3 * length // 2
    assert found[0]["audit"] == "KR" * (length // 2)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 1, "assistant", "Hi."),
            (2, None, "user", "One."), (2, None, "user", "One."), (2, 4, None, "Two."), (3, None, None, None)]
    found = {r["conv_id"]: r for r in conversations.repair_reports(
        conversations.edit_steps(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found[None]["audit"] == "DIKKDI" and found[None]["duplicate"] == 1 and found[None]["blank"] == 1
    assert (found[2]["audit"], found[2]["gaps"], found[2]["cost"]) == ("KDR", 0, 7)
    assert (found[3]["audit"], found[3]["sha256"]) == ("D", hashlib.sha256(b"").hexdigest())
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_reports(conversations.edit_steps(empty)).count() == 0
