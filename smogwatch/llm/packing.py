"""Packing of token pieces into sequences by a distributed grouping genetic algorithm.

Pieces are dealt at random into shards of a few thousand. A shard is packed on
several islands at once, each with its own small population of packings. A
crossover takes well-filled sequences whole from one parent into a copy of the
other, dissolves the sequences that now hold something twice, and puts their
displaced pieces where they fit best. After each epoch an island's best packing
migrates to the next island; the best of all islands is the result. The shards'
emptiest sequences are then dissolved and packed once more together.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.tokens import token_pieces
from smogwatch.session import checkpointed

SHIFT = 32  # bits below a free length that hold the sequence number


def best_fit(lengths: np.ndarray, order: np.ndarray, packing: np.ndarray, free: list[int], capacity: int) -> None:
    """Put the pieces in ``order`` where the least room is left over; open sequences as needed.

    ``free`` lists the room in each sequence, ``packing`` gets each piece's sequence.
    """
    room = sorted((left << SHIFT) + number for number, left in enumerate(free) if left)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(room, length << SHIFT)
        if at == len(room):
            number, left = len(free), capacity
            free.append(capacity)
        else:
            entry = room.pop(at)
            number, left = entry & ((1 << SHIFT) - 1), entry >> SHIFT
        packing[item] = number
        free[number] = left = left - length
        if left:
            insort(room, (left << SHIFT) + number)


def quality(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> tuple[int, float]:
    """Sorts better packings first: fewer sequences, then fuller ones."""
    fill = np.bincount(packing, lengths)
    fill = fill[fill > 0]
    return len(fill), -float(np.square(fill / capacity).sum())


def crossover(lengths: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int,
              random: np.random.Generator) -> np.ndarray:
    """A copy of ``base`` with about a third of ``donor``'s best-filled sequences injected whole."""
    fill = np.bincount(donor, lengths)
    fullest = np.argsort(-fill - random.random(len(fill)) * 0.02 * capacity)[:max(1, len(fill) // 2)]
    chosen = np.zeros(len(fill), bool)
    chosen[fullest[random.random(len(fullest)) < 0.6]] = True
    injected = chosen[donor]
    broken = np.zeros(base.max() + 1, bool)
    broken[base[injected]] = True
    displaced = np.flatnonzero(broken[base] & ~injected)
    child = base.copy()
    child[injected] = donor[injected] + len(broken)
    stay = np.ones(len(base), bool)
    stay[displaced] = False
    numbers, child[stay] = np.unique(child[stay], return_inverse=True)
    free = (capacity - np.bincount(child[stay], lengths[stay], len(numbers))).astype(int).tolist()
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, free, capacity)
    return child


def evolve(lengths: np.ndarray, guests: list[np.ndarray], capacity: int, random: np.random.Generator,
           population: int, generations: int) -> np.ndarray:
    """The best packing that an island finds from its guests and fresh packings."""
    packings = [np.asarray(g) for g in guests]
    while len(packings) < population:
        packing, noise = np.zeros(len(lengths), np.int64), random.random(len(lengths)) * len(packings) * 0.05 * capacity
        best_fit(lengths, np.argsort(-(lengths + noise), kind="stable"), packing, [], capacity)
        packings.append(packing)
    scored = sorted(((quality(lengths, p, capacity), i, p) for i, p in enumerate(packings)), key=lambda x: x[:2])
    fewest = -(-int(lengths.sum()) // capacity)
    for step in range(generations):
        if scored[0][0][0] == fewest:  # nothing can be better
            break
        base, donor = random.permutation(len(scored))[:2]
        child = crossover(lengths, scored[base][2], scored[donor][2], capacity, random)
        scored[-1] = min(scored[-1], (quality(lengths, child, capacity), population + step, child), key=lambda x: x[:2])
        scored.sort(key=lambda x: x[:2])
    return scored[0][2]


def _evolved(state: DataFrame, capacity: int, epoch: int, population: int, generations: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            best = []
            for shard, island, lengths, guests in zip(*(batch[c] for c in ("shard", "island", "lengths", "guests"))):
                random = np.random.default_rng((shard.as_py(), island.as_py(), epoch))
                best.append(evolve(lengths.values.to_numpy().astype(np.int64),
                                   [np.array(g, np.int64) for g in guests.as_py()], capacity, random, population,
                                   generations).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["island"], batch["lengths"], pa.array(best, pa.list_(pa.int32()))],
                ["shard", "island", "lengths", "best"])

    return state.mapInArrow(run, "shard long, island int, lengths array<int>, best array<int>")


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = 4096, islands: int = 3, epochs: int = 2,
         population: int = 4, generations: int = 4) -> DataFrame:
    """Assign pieces to sequences of at most ``capacity``, as few as can be found.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns; all
    of them come back, with ``sequence_id`` and ``offset``, the place in the
    sequence. Sequences have no gaps. Equal rows are separate pieces.
    """
    shards = int(pieces.count() // shard_pieces) + 1
    # Two rounds: the second packs what the first left in its emptiest sequences.
    first = _pack_shards(pieces, shards, 0, capacity, islands, epochs, population, generations)
    if shards == 1:
        return first
    first = checkpointed(first.withColumn("_left", F.col("_fill") < capacity * 0.97))
    rest = first.where("_left").select(*pieces.columns)
    again = _pack_shards(rest, int(rest.count() // shard_pieces) + 1, shards, capacity, islands, epochs, population,
                         generations)
    return first.where("not _left").drop("_left").unionByName(again)


def _pack_shards(pieces: DataFrame, shards: int, number: int, capacity: int, islands: int, epochs: int,
                 population: int, generations: int) -> DataFrame:
    """Pack each of ``shards`` random parts on its own; their numbers start at ``number``."""
    row = F.struct(*[F.col(c) for c in pieces.columns])
    parts = checkpointed(
        pieces.select((F.pmod(F.xxhash64(*pieces.columns, F.lit(number)), F.lit(shards)) + number).alias("shard"),
                      row.alias("row")).groupBy("shard").agg(F.collect_list("row").alias("rows")))
    lengths = F.transform("rows", lambda r: r["length"].cast("int"))
    state = parts.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         lengths.alias("lengths"), F.array().cast("array<array<int>>").alias("guests"))
    state = state.repartition("shard", "island")
    for epoch in range(epochs):
        state = checkpointed(_evolved(state, capacity, epoch, population, generations))
        if epoch + 1 < epochs:
            moved = state.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                 F.col("best").alias("guest"))
            state = state.join(moved, ["shard", "island"]).select("shard", "island", "lengths",
                                                                  F.array("best", "guest").alias("guests"))
    return _placed(state, capacity).join(parts, "shard").select(
        "shard", F.inline(F.arrays_zip("rows", "sequence", "offset", "fill"))).select(
        "rows.*", (F.col("shard") * (1 << SHIFT) + F.col("sequence")).alias("sequence_id"), "offset",
        F.col("fill").alias("_fill"))


def _placed(state: DataFrame, capacity: int) -> DataFrame:
    """The best packing of each shard: ``sequence``, ``offset`` and ``fill`` for each piece."""
    def place(batches):
        for batch in batches:
            out = []
            for shard, best, lengths in zip(*(batch[c] for c in ("shard", "best", "lengths"))):
                lengths = lengths.values.to_numpy().astype(np.int64)
                packing = min((p.values.to_numpy() for p in best.values), key=lambda p: quality(lengths, p, capacity))
                order = np.argsort(packing, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                new = np.searchsorted(packing[order], packing[order])
                offset = np.empty(len(lengths), np.int64)
                offset[order] = before - before[new]
                fill = np.bincount(packing, lengths).astype(np.int64)
                out.append((shard.as_py(), packing.astype(np.int64), offset, fill[packing]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int64()), *(
                pa.array([r[i] for r in out], pa.list_(pa.int64())) for i in (1, 2, 3))],
                ["shard", "sequence", "offset", "fill"])

    islands = state.groupBy("shard").agg(F.collect_list("best").alias("best"), F.first("lengths").alias("lengths"))
    return islands.mapInArrow(place, "shard long, sequence array<long>, offset array<long>, fill array<long>")


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, **settings: int) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset``. Only documents longer than ``capacity`` are cut. A null or
    empty text is one piece with the end mark. Repeated rows are packed as often
    as they occur; other columns are ignored.
    """
    pieces = token_pieces(docs, vocabulary, capacity).select("doc_id", "piece", "start", "length",
                                                             F.crc32("ids").alias("ids_crc32"))
    return pack(checkpointed(pieces), capacity, **settings).drop("_fill")


def training_sequences(docs: DataFrame, placed: DataFrame, vocabulary: bytes, capacity: int = 1024) -> DataFrame:
    """The sequences themselves, from the documents and where ``pack_documents`` placed their pieces.

    Returns ``sequence_id``, ``ids`` (little-endian 32-bit token ids, all pieces
    in order) and ``doc_ids`` and ``offsets`` of the pieces. The texts are
    tokenized again, which is cheaper than keeping their ids while packing.
    """
    same = ["doc_id", "piece", "length", "ids_crc32"]
    known = [F.coalesce(c, F.lit(-1)).alias(c) if c == "doc_id" else F.col(c) for c in same]
    # Equal pieces share one copy of their ids and go to as many places as there are.
    ids = (token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids")).select(*known, "ids")
           .dropDuplicates(same))
    pieces = ids.join(placed.select(*known, "sequence_id", "offset"), same)
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"),
        F.transform("parts", lambda part: F.nullif(part["doc_id"], F.lit(-1))).alias("doc_ids"),
        F.col("parts.offset").alias("offsets"))
