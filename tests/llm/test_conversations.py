"""Repair of conversations against a search over all edits, on turns made up for the test."""

import functools
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from smogwatch.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost int"


def by_search(turns):
    """Counts of faults, and the least (cost, edits) with the lines they leave."""
    seen, faults = set(), []
    for role, text in turns:
        shown = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def best(at, last, inserted):
        wanted = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def then(cost, edit, line, *state):
            rest = best(*state)
            if rest:
                found.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            then(2, "I", (f"{wanted}:",), at, wanted[0], inserted + 1)
        if at < len(turns):
            role, text = turns[at]
            then(3, "D", (), at + 1, last, 0)
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] != "")
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    then(extra, "K", (f"{role}:{text}",), at + 1, role[0], 0)
                then(2 + extra, "R", (f"{wanted}:{text}",), at + 1, wanted[0], 0)
        return min(found, default=None)

    cost, audit, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut", " ", None, "é?"]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice([*texts, f"{i}."]), "x", 1)
            for conv in [*range(150), None] for i in range(rng.randint(1, 7))]
    rows += [(500, i // 2, rng.choice(roles), rng.choice([*texts, f"{i}.", f"{i}"]), "x", 1) for i in range(50)]
    return spark.createDataFrame(rows + [(501, 1, "user", "Hi.", "x", 1)] * 45, SCHEMA)


@pytest.mark.parametrize("part_rows", [16_384, 7])
def test_edits_are_the_cheapest(turns, part_rows):
    """Also for conversations of many parts."""
    want = {}
    for row in turns.withColumn("h", F.xxhash64(F.coalesce("text", F.lit("")))).collect():
        want.setdefault(row.conv_id, []).append(row)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(repair_conversations(turns.repartition(3), part_rows)).collect()}
    assert got.keys() == want.keys()
    for conv, rows in want.items():
        rows.sort(key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.h))
        numbers = {r.turn for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert got[conv] == (gaps, *by_search(tuple((r.role or "", r.text or "") for r in rows))), conv


def test_no_turns_give_no_conversations(spark):
    assert conversation_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
