"""Comparison of sources against plain Python, and the transducer that it counts with."""

import collections
import random
import re

import pyarrow as pa
import pytest

from smogwatch.llm.source_audit import compare_sources, shares
from smogwatch.llm.transducer import Transducer
from smogwatch.session import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, top, least):
    counts, docs, out = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), []
    for lang, source, text in rows:
        found = [t.translate(SMALL) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    for lang, seen in docs.items():
        terms = sorted((t for t, n in seen.items() if n >= least), key=str.encode)
        own = {s: [c[t] for t in terms] for (a, s), c in counts.items() if a == lang}

        def share(values):
            return [1 + 10 ** 9 * (c + 1) // (sum(values) + len(terms)) for c in values]

        p, q = {s: share(c) for s, c in own.items()}, share([sum(c) for c in zip(*own.values())])
        for s in own:
            pairs = sorted((-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode(), o) for o in own if o != s)
            marks = sorted((-((a - b) ** 2 // b), t.encode(), t) for a, b, t, c in zip(p[s], q, terms, own[s]) if c and a > b)
            for part, items in (("pair", pairs), ("term", marks[:top])):
                out += [(lang, s, part, item, -value, n) for n, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def test_transducer_finds_terms_and_places():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abcé語", k=rng.randint(1, 8))).encode() for _ in range(2000)})
    machine = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert machine.places(pa.array([*terms, b"abd", b"", b"a" * 90])).tolist() == [*range(len(terms)), -1, -1, -1]
    assert [machine.term(i) for i in range(len(terms))] == terms
    # Minimal: no two states have the same continuations.
    ways = collections.defaultdict(list)
    for move, to in zip(machine.moves.tolist(), machine.to.tolist()):
        ways[move >> 8].append((move & 255, to))
    assert len({(bool(f), tuple(ways[s])) for s, f in enumerate(machine.final)}) == len(machine.final)
    assert Transducer.build([]).places(pa.array([b"a"])).tolist() == [-1]


def test_shares_are_exact_for_huge_counts():
    count, total = 3 * 10 ** 14 + 7, 10 ** 15 - 11
    assert shares(pa.array([count]).to_numpy(), total, 9)[0] == 1 + 10 ** 9 * (count + 1) // (total + 9)


@pytest.mark.parametrize("block_bytes", [64 << 20, 1])
def test_landed_tables_match(spark, odd, block_bytes):
    """Also if the transducers come in several blocks."""
    docs = read_table(spark, odd, "documents")
    want = by_hand([(r.lang, r.source, r.text) for r in docs.collect()], 50, 3)
    assert sorted(map(tuple, compare_sources(docs, top=50, block_bytes=block_bytes).collect())) == want


def test_odd_rows(spark):
    rows = [("x", "a", "1 2"), ("x", "b", None), ("y", None, "Ab"), ("y", "q", "aB-ab É"), ("y", "z", "AB é"), (None, None, "q" * 70_000)]
    docs = spark.createDataFrame([(*r, 0, "t") for r in rows * 2], "lang string, source string, text string, rank int, place string")
    assert sorted(map(tuple, compare_sources(docs, min_docs=2).collect())) == by_hand(rows * 2, 200, 2)
    assert compare_sources(docs.limit(0)).count() == 0
