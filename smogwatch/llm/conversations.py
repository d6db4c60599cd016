"""Repair of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ended by the assistant. The cheapest edits that lead there
come from a dynamic program over four states: what the conversation so far ends
with. Costs are computed from the last turn backwards and edits are chosen
walking forwards, so that of equally cheap edits the first in ASCII order wins.

Only the cost vectors at checkpoints are kept. A text of turns is cut twice:

* Spark sorts all turns and cuts the order into parts of bounded size. Most
  conversations lie in one part. Of a longer one each part gives the cost between
  any two states at its ends; these add up to the vector behind every part.
* Inside a part, a vector is kept for every square root of its length, and the
  block between two of them is computed again when the walk gets there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.session import materialize, new_run_dir

# What a repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn that alternation asks for.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 60
# Behind the last turn: only an empty conversation or one that the assistant ends may stop.
END = (0, 2 * INSERT, INSERT, 0)
BLANKS = " \t\n\v\f\r"
# Faults of a turn; those from GONE on have to be deleted.
SOUND, CUT_OFF, GONE = range(3)

PART = ("conv_id long, part long, edge boolean, turns array<long>, roles array<string>, texts array<string>")
REPAIRED = ("conv_id long, part long, min_turn long, max_turn long, n_turns long, blank long, duplicate long, "
            "truncated long, illegal long, first_role string, last_role string, cost long, audit string, "
            "repaired string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _moves(role: str, fault: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: initial, cost and the state after it."""
    moves = [("D", DELETE, state)]
    if fault < GONE:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if role == "s" and state == START:
            moves.append(("K", extra, SYSTEM))
        elif role and role == ROLES[NEXT[state]][0]:
            moves.append(("K", extra, NEXT[state]))
        moves.append(("R", REROLE + extra, NEXT[state]))
    return moves


# A turn's code stands for the initial of its role and its fault.
INITIALS = ("s", "u", "a", "")
MOVES = [[_moves(role, fault, state) for state in range(4)] for role in INITIALS for fault in range(3)]


def turn_code(role: str, fault: int) -> int:
    """Place in ``MOVES`` of a turn."""
    initial = role[:1]
    return 3 * (INITIALS.index(initial) if initial in INITIALS else 3) + fault


def costs_before(code: int, after: Sequence[int]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those behind it."""
    best = [min(cost + after[to] for _, cost, to in moves) for moves in MOVES[code]]
    user, assistant = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    return min(best[START], INSERT + user), min(best[SYSTEM], INSERT + user), user, assistant


def cheapest_edits(codes: bytes, state: int = START, after: Sequence[int] = END) -> Iterator[tuple[int, str, int]]:
    """Edits that lead from ``state`` to the least cost: index of the turn, initial, state after it.

    ``after`` has the costs behind the last turn. Inserted turns carry the index of the
    turn they precede. With ``END`` the turns missing at the end are inserted too.
    """
    step, saved, costs = isqrt(len(codes)) + 1, {}, tuple(after)
    for at in range(len(codes), 0, -1):
        if at % step == 0 or at == len(codes):
            saved[at] = costs
        costs = costs_before(codes[at - 1], costs)
    for first in range(0, len(codes), step):
        last = min(first + step, len(codes))
        block = [saved[last]]
        for code in reversed(codes[first:last]):
            block.append(costs_before(code, block[-1]))
        for at in range(first, last):
            behind, here = block[last - at - 1], block[last - at]
            while True:
                left = here[state]
                options = MOVES[codes[at]][state]
                if options[0][1] + behind[state] != left and INSERT + here[NEXT[state]] == left:
                    state = NEXT[state]
                    yield at, "I", state
                    continue
                edit, _, state = next(m for m in options if m[1] + behind[m[2]] == left)
                yield at, edit, state
                break
    if after is END:
        while END[state]:
            state = NEXT[state]
            yield len(codes), "I", state


def _key(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def _faults(roles: Sequence[str], texts: Sequence[str], seen: Iterable[bytes]) -> tuple[bytes, int, int, int]:
    """Codes of the turns of a part, and how many are blank, repeated and cut off."""
    seen, codes, blank, duplicate, truncated = set(seen), bytearray(), 0, 0, 0
    for role, text in zip(roles, texts):
        fault, shown, key = SOUND, text.rstrip(BLANKS), _key(role, text)
        if not shown:
            fault, blank = GONE, blank + 1
        elif key in seen:
            fault, duplicate = GONE, duplicate + 1
        elif shown[-1] not in ".!?":
            fault, truncated = CUT_OFF, truncated + 1
        seen.add(key)
        codes.append(turn_code(role, fault))
    return bytes(codes), blank, duplicate, truncated


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _mapped(df: DataFrame, make, schema: str) -> DataFrame:
    """``make(row) -> tuple`` for every row, a bounded number of rows at a time."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                yield _table([make(row) for row in batch.slice(first, 256).to_pylist()], arrow)

    return df.mapInArrow(run, schema)


def conversation_parts(turns: DataFrame, part_rows: int = 16_384, part_chars: int = 4_000_000) -> DataFrame:
    """Turns in order, packed into parts of at most ``part_rows`` turns of one conversation.

    ``part`` numbers all parts in order; ``edge`` marks those whose conversation may have
    others. Turns are ordered by ``turn`` (nulls first), then in a fixed order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(PART))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal turns may lie in any order; numbering them lets even those be parted.
    rows = rows.withColumn("_tie", F.xxhash64("text")).withColumn("_copy", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "_tie", "_copy"]

    def pack(batches):
        number, held, size, joined, done = TaskContext.get().partitionId() << 32, [], 0, True, []

        def close(edge):
            ids, *columns = zip(*held)
            return (ids[0], number, edge, *map(list, columns))

        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                for row in zip(*(c.to_pylist() for c in batch.slice(first, 1024).columns)):
                    other = held and held[0][0] != row[0]
                    if other or len(held) >= part_rows or size >= part_chars:
                        done.append(close(joined or not other))
                        number, held, size, joined = number + 1, [], 0, not other
                    held.append(row)
                    size += len(row[3])
                yield _table(done, arrow)
                done = []
        if held:
            yield _table([close(True)], arrow)

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie", "_copy").mapInArrow(pack, PART)


def _context(parts: DataFrame, folder: str) -> DataFrame:
    """What the parts of conversations of several parts have to know of each other.

    Returns for each ``part`` the ``seen`` turns that occur in earlier parts, the costs
    ``after`` it and the ``state`` before it.
    """
    keys = _mapped(parts.select("conv_id", "part", "roles", "texts"), lambda r: (
        r["conv_id"], r["part"], list({_key(*t) for t in zip(r["roles"], r["texts"])})),
        "conv_id long, part long, keys array<binary>")
    # Each part names a turn once, so a group has at most one row for each part of a conversation.
    keys = keys.select("conv_id", "part", F.explode("keys").alias("key"))
    firsts = keys.groupBy("conv_id", "key").agg(F.min("part").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (keys.alias("k").join(firsts.alias("f"), F.col("k.conv_id").eqNullSafe(F.col("f.conv_id"))
                                  & (F.col("k.key") == F.col("f.key")) & (F.col("part") > F.col("first")))
             .groupBy("part").agg(F.collect_list("k.key").alias("seen")))

    def between(row):
        codes = _faults(row["roles"], row["texts"], row["seen"] or ())[0]
        costs = []
        for end in range(4):
            vector = tuple(0 if state == end else NEVER for state in range(4))
            for code in reversed(codes):
                vector = costs_before(code, vector)
            costs += [min(c, NEVER) for c in vector]
        return row["conv_id"], row["part"], codes, costs

    coded = materialize(_mapped(parts.drop("turns", "edge").join(again, "part", "left"), between,
                                "conv_id long, part long, codes binary, costs array<long>"), f"{folder}/codes")

    def vectors(table):
        rows, after, out = sorted(table.to_pylist(), key=lambda r: -r["part"]), END, []
        for row in rows:
            out.append((row["part"], list(after), row is rows[0]))
            after = [min(row["costs"][4 * end + state] + after[end] for end in range(4)) for state in range(4)]
        return pa.Table.from_batches([_table(out, pa.schema([("part", pa.int64()), ("after", pa.list_(pa.int64())),
                                                             ("last", pa.bool_())]))])

    after = coded.select("conv_id", "part", "costs").groupBy("conv_id").applyInArrow(
        vectors, "part long, after array<long>, last boolean")

    def leads(row):
        ends = []
        for state in range(4):
            for _, _, state in cheapest_edits(row["codes"], state, row["after"]):
                pass
            ends.append(state)
        return row["conv_id"], row["part"], row["after"], row["last"], ends

    walked = materialize(_mapped(coded.drop("costs").join(after, "part"), leads,
                                 "conv_id long, part long, after array<long>, last boolean, ends array<int>"),
                         f"{folder}/ends")

    def states(table):
        state, out = START, []
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            out.append((row["part"], state))
            state = row["ends"][state]
        return pa.Table.from_batches([_table(out, pa.schema([("part", pa.int64()), ("state", pa.int32())]))])

    state = walked.select("conv_id", "part", "ends").groupBy("conv_id").applyInArrow(states, "part long, state int")
    return walked.select("part", "after", "last").join(state, "part").join(again, "part", "left")


def _repaired(row: dict) -> tuple:
    roles, texts = row["roles"], row["texts"]
    codes, blank, duplicate, truncated = _faults(roles, texts, row["seen"] or ())
    after = END if row["last"] is None or row["last"] else row["after"]
    audit, lines, cost = [], [], 0
    for at, edit, state in cheapest_edits(codes, row["state"] or START, after):
        audit.append(edit)
        if edit == "D":
            cost += DELETE
            continue
        cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + (edit != "I" and codes[at] % 3 == CUT_OFF)
        lines.append(f"{roles[at] if edit == 'K' else ROLES[state]}:{'' if edit == 'I' else texts[at]}")
    turns = {t for t in row["turns"] if t is not None}
    pairs = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (row["conv_id"], row["part"], min(turns, default=None), max(turns, default=None), len(turns), blank,
            duplicate, truncated, pairs, roles[0], roles[-1], cost, "".join(audit), "\n".join(lines) if lines else None)


def repair_conversations(turns: DataFrame, part_rows: int = 16_384) -> DataFrame:
    """Make every conversation alternate between user and assistant with the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A turn is blank, or repeats an earlier one (role and text), or is cut off (its last
    character is none of ``.!?``); the first that holds counts. Edits: keep (K); give it
    the role user or assistant (R, costs 2); delete (D, costs 3; blank and repeated turns
    have to go); insert an empty turn (I, costs 2). A cut-off turn that stays costs 1.

    Returns one row per part of a conversation, nearly always one: its ``audit`` (the
    initials of the edits), the ``repaired`` turns as lines of ``role:text`` (null if none
    is left), the ``cost`` and counts of faults. ``conversation_reports`` joins the parts.

    A null role or text counts as empty, and turns without ``conv_id`` are one
    conversation. Turns with equal numbers keep a fixed order, equal ones side by side.
    """
    folder = new_run_dir(turns.sparkSession, "conversations")
    parts = materialize(conversation_parts(turns, part_rows), f"{folder}/parts")
    edge = parts.where("edge")
    context = _context(edge, folder)
    nothing = [F.lit(None).cast(context.schema[c].dataType).alias(c) for c in ("after", "last", "state", "seen")]
    rows = parts.where("not edge").select("*", *nothing).unionByName(edge.join(context, "part"))
    return _mapped(rows, _repaired, REPAIRED)


def conversation_reports(parts: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbours that don't alternate, before the repair;
    ``repaired_sha256`` is the digest of all repaired lines. Parts are read in order and
    never held together.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(REPORT))

    def run(batches):
        now, first, done = None, True, []

        def report():
            gaps = now["max_turn"] - now["min_turn"] + 1 - now["n_turns"] if now["n_turns"] else 0
            return (now["conv_id"], gaps, now["blank"], now["duplicate"], now["truncated"], now["illegal"], now["cost"],
                    "".join(now["audits"]), now["digest"].hexdigest())

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if now is None or now["conv_id"] != row["conv_id"]:
                        if now is not None:
                            done.append(report())
                        now, first = {**row, "digest": hashlib.sha256(), "audits": []}, True
                    else:
                        for count in ("blank", "duplicate", "truncated", "illegal", "cost"):
                            now[count] += row[count]
                        now["illegal"] += now["last_role"][:1] + row["first_role"][:1] not in ("su", "ua", "au")
                        now["last_role"] = row["last_role"]
                        if row["n_turns"]:
                            now["n_turns"] += row["n_turns"] - (row["min_turn"] == now["max_turn"])
                            now["min_turn"] = row["min_turn"] if now["min_turn"] is None else now["min_turn"]
                            now["max_turn"] = row["max_turn"]
                    now["audits"].append(row["audit"])
                    if row["repaired"] is not None:
                        now["digest"].update(("" if first else "\n").encode() + row["repaired"].encode())
                        first = False
                yield _table(done, arrow)
                done = []
        if now is not None:
            yield _table([report()], arrow)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, REPORT)
