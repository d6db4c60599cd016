"""Sorted terms as a minimal acyclic transducer.

The automaton reads the UTF-8 bytes of a term and adds up numbers on its way; the
sum is the term's place among all terms in byte order. States with equal
continuations are one, so common beginnings and endings are stored once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


class Transducer:
    """Maps terms to their places 0, 1, 2, ... in byte order, and back.

    A transition is an entry of three arrays, sorted by state and byte: ``moves``
    (state * 256 + byte), ``to`` and ``skipped`` (terms before those that go this way).
    """

    def __init__(self, moves: np.ndarray, to: np.ndarray, skipped: np.ndarray, final: np.ndarray):
        self.moves, self.to, self.skipped, self.final = moves, to, skipped, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """The transducer of distinct terms that come in byte order."""
        known: dict[tuple, int] = {}
        size: list[int] = []     # terms that end in or behind each finished state
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        before = b""

        def finish(depth: int) -> None:
            """Finish the states of the last term that lie deeper; equal ones are shared."""
            while len(path) > depth + 1:
                final, moves = path.pop()
                state = known.setdefault((final, tuple(moves)), len(size))
                if state == len(size):
                    size.append(final + sum(size[to] for _, to in moves))
                path[-1][1].append((before[len(path) - 1], state))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
            finish(shared)
            path.extend((False, []) for _ in term[shared:])
            path[-1] = (True, path[-1][1])
            before = term
        finish(0)
        moves, to, skipped, finals = [], [], [], []
        for state, (final, leaving) in enumerate([*known, path[0]]):
            passed = int(final)
            finals.append(final)
            for byte, target in leaving:
                moves.append(state << 8 | byte)
                to.append(target)
                skipped.append(passed)
                passed += size[target]
        return cls(np.array(moves, np.int64), np.array(to, np.int64), np.array(skipped, np.int64), np.array(finals, bool))

    def places(self, terms: pa.Array) -> np.ndarray:
        """Place of each term, or -1. All terms take a step at a time."""
        found = np.full(len(terms), -1, np.int64)
        if not len(terms) or not len(self.moves):
            return found
        _, offsets, data = terms.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[terms.offset:terms.offset + len(terms) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        term, at, end = np.arange(len(terms)), offsets[:-1], offsets[1:]
        state, total = np.full(len(terms), len(self.final) - 1), np.zeros(len(terms), np.int64)
        while len(term):
            ended = at == end
            here = ended & self.final[state]
            found[term[here]] = total[here]
            term, at, end, state, total = (x[~ended] for x in (term, at, end, state, total))
            move = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
            goes = self.moves[edge] == move
            edge = edge[goes]
            term, at, end = term[goes], at[goes] + 1, end[goes]
            state, total = self.to[edge], total[goes] + self.skipped[edge]
        return found

    def term(self, place: int) -> bytes:
        """The term at a place."""
        state, out = len(self.final) - 1, bytearray()
        while place or not self.final[state]:
            first, last = np.searchsorted(self.moves, [state << 8, state + 1 << 8])
            edge = first + int(np.searchsorted(self.skipped[first:last], place, "right")) - 1
            out.append(int(self.moves[edge]) & 255)
            state, place = self.to[edge], place - int(self.skipped[edge])
        return bytes(out)

    def to_bytes(self) -> bytes:
        """Everything but the sizes is 32 bits wide; a transducer has far fewer transitions."""
        head = np.array([len(self.moves), len(self.final)], "<i8")
        return b"".join([head.tobytes(), self.moves.astype("<i8").tobytes(), self.to.astype("<i4").tobytes(),
                         self.skipped.astype("<i4").tobytes(), self.final.astype("u1").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        """The transducer that ``to_bytes`` wrote."""
        n, states = np.frombuffer(data, "<i8", 2).tolist()
        return cls(np.frombuffer(data, "<i8", n, 16), np.frombuffer(data, "<i4", n, 16 + 8 * n).astype(np.int64),
                   np.frombuffer(data, "<i4", n, 16 + 12 * n).astype(np.int64),
                   np.frombuffer(data, "u1", states, 16 + 16 * n).astype(bool))
