"""Documents with nearly the same word n-grams, joined through prefix trees.

A document is the set of its distinct n-grams. Two documents link when their
sets overlap by ``percent`` of the union or more.

1. Blocking. Sets that overlap that much differ in few n-grams. The n-grams, in
   the order of their hashes, are cut into one range more than a pair of such
   sets can differ in, so the two agree on a whole range. Sets that agree on a
   range are candidates; only candidates that hang together have to meet.
   N-grams that very many documents share say little and would tie unrelated
   documents together, so they are left out of the ranges, unless they make up
   most of a document.
2. Prefix trees. A group of candidates orders its n-grams alike, common ones
   first, and stores the sets as paths of a tree. A set walks the tree once:
   overlap with a shared path is counted once for all sets below it, and a
   branch is left as soon as what remains cannot reach the needed overlap, or
   everything below already belongs to the set's own component.
3. Groups too large for a task are split. Each part gets the same few members
   of the group, which tie the parts together; whatever stays outside the
   group's main component is then compared with every part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.blocks import bucket_count, bucket_of, packed, unpacked, with_columns
from smogwatch.llm.components import connected_components
from smogwatch.llm.id_filter import mark_possible
from smogwatch.llm.words import WordReader, group_starts, mix, text_pieces
from smogwatch.session import checkpointed

EDGE = np.dtype([("key", "<u8"), ("node", "<i8")])
# Up to this many ranges, a range without n-grams counts as one to agree on.
# Sets with more ranges always agree on some that have n-grams (the chance of
# the contrary is below 1e-6 for a pair that only just links).
EMPTY_RANGES = 16
# Share of documents from which an n-gram is common, and of a document's n-grams that must be left without those.
COMMON_SHARE, LEAST_REST = 0.001, 0.3


class Sets:
    """Distinct n-grams of several texts, sorted by text and hash."""

    def __init__(self, reader: WordReader, texts: pa.Array, size: int):
        words = reader.read(texts, lower=True)
        count = np.diff(words.first)
        grams, whole = words.runs(size)
        text, gram = [words.text[:len(grams)][whole]], [grams[whole]]
        for short in range(1, size):  # too short for an n-gram: the whole sequence is one
            at = np.flatnonzero(count == short)
            if len(at):
                text.append(at)
                gram.append(words.runs(short)[0][words.first[at]])
        text, gram = np.concatenate(text), np.concatenate(gram)
        order = np.lexsort((gram, text))
        text, gram = text[order], gram[order]
        keep = group_starts(text, gram)
        self.text, self.gram = text[keep], gram[keep]
        self.size = np.bincount(self.text, minlength=len(texts))
        self.first = np.append(0, np.cumsum(self.size))
        self.node = np.zeros(len(texts), np.int64)
        full = np.flatnonzero(self.size)
        if len(full):
            total = np.add.reduceat(mix(self.gram, 5), self.first[full])
            self.node[full] = mix(total ^ self.size[full].astype(np.uint64), 6).view(np.int64)


def _levels(longest: int, percent: int) -> np.ndarray:
    """Upper ends of size classes such that linked sets lie in one class or in neighbouring ones."""
    tops = [0]
    while tops[-1] < longest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array([*tops, *((tops[-1] + 1) * 100 // percent for _ in "1")])


def _ranges(sets: Sets, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-gram ranges of each set, for its size class and the next, with the text.

    Sets of which at least ``LEAST_REST`` is left without ``common`` n-grams give
    ranges of that rest; those with little more than that, or less, give ranges
    of all their n-grams. The overlap is as wide as linked sets can differ, so
    two of them always have one kind in common.
    """
    tops = _levels(int(sets.size.max(initial=0)), percent)
    level = np.searchsorted(tops, sets.size)
    at = np.minimum(np.searchsorted(common, sets.gram), max(len(common) - 1, 0))
    rare = common[at] != sets.gram if len(common) else np.ones(len(sets.gram), bool)
    rest = np.bincount(sets.text[rare], minlength=len(sets.size)) / np.maximum(sets.size, 1)
    most = (100 * LEAST_REST + 100 - percent) / percent
    keys, texts = [], []
    for way, (takes, grams) in enumerate(((rest >= LEAST_REST, rare), (rest <= most, np.ones(len(rare), bool)))):
        if not len(common) and way:  # both ways are the same
            break
        use = grams & takes[sets.text]
        owner, value, high = sets.text[use], mix(sets.gram[use], 7 + way), sets.gram[use] >> np.uint64(32)
        for up in (0, 1):
            top = tops[np.minimum(level + up, len(tops) - 1)]
            parts = np.where(takes & (sets.size > 0), 2 * top * (100 - percent) // (100 + percent) + 1, 0)
            begin = np.cumsum(parts) - parts
            cell = begin[owner] + (high * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(int(parts.sum()), np.uint64)
            new = group_starts(cell)
            if len(new):
                total[cell[new]] = np.add.reduceat(value, new)
            text = np.repeat(np.arange(len(parts)), parts)
            place = ((np.arange(len(total)) - begin[text]) * 4096 + level[text] + up) * 2 + way
            full = (total != 0) | (parts[text] <= EMPTY_RANGES)
            keys.append(mix(total[full] + mix(place[full].astype(np.uint64), 8)))
            texts.append(text[full])
    return np.concatenate(keys), np.concatenate(texts)


def _joined(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie the nodes of each key to its smallest: what is left to match elsewhere, and the ties."""
    edges = edges[np.lexsort((edges["node"], edges["key"]))]
    new = group_starts(edges["key"])
    first = np.repeat(edges["node"][new], np.diff(np.append(new, len(edges))))
    ties = np.zeros(len(edges), EDGE)
    ties["key"], ties["node"] = first.view(np.uint64), edges["node"]
    return edges[new], np.unique(ties[first != edges["node"]])


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``node`` (a 64-bit hash of the n-gram set, null if empty) and ``n_shingles``."""
    def find(batches):
        reader = WordReader()
        for batch in batches:
            for piece in text_pieces(batch):
                sets = Sets(reader, piece["text"], size)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(sets.node, mask=sets.size == 0), pa.array(sets.size.astype(np.int64))],
                    ["doc_id", "node", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, node long, n_shingles long")


def common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of n-grams that ``COMMON_SHARE`` of all documents have.

    Each batch reports those that are common in it, so there are at most
    ``1 / COMMON_SHARE`` times the n-grams of a mean document, whatever the size
    of the corpus. Which n-grams are found affects the work to do, not the result.
    """
    def count(batches):
        reader = WordReader()
        for batch in batches:
            grams = [Sets(reader, piece["text"], size).gram for piece in text_pieces(batch)]
            found, n = np.unique(np.concatenate(grams) if grams else np.zeros(0, np.uint64), return_counts=True)
            often = n >= max(4, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found[often].view(np.int64), 0)),
                                              pa.array(np.append(n[often], batch.num_rows))], ["gram", "n"])

    # The number of documents is counted along, under the n-gram 0.
    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts)
    total = counts.where("gram = 0").agg(F.max("n")).first()[0] or 0
    found = counts.where((F.col("gram") != 0) & (F.col("n") >= max(8.0, total * COMMON_SHARE))).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy().astype(np.int64).view(np.uint64))


def candidate_edges(docs: DataFrame, size: int, percent: int, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets which agree on a range of n-grams."""
    buckets = bucket_count(docs, bucket_bytes)
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, size))  # bounded by COMMON_SHARE

    def find(batches):
        reader = WordReader()
        for batch in batches:
            parts = []
            for piece in text_pieces(batch):
                sets = Sets(reader, piece["text"], size)
                keys, text = _ranges(sets, percent, common.value)
                edges = np.zeros(len(keys), EDGE)
                edges["key"], edges["node"] = keys, sets.node[text]
                parts.append(edges)
            if parts and sum(map(len, parts)):
                rest, ties = _joined(np.concatenate(parts))
                yield with_columns(packed(rest, bucket_of(rest["key"], buckets), "ranges"), names, types)
                if len(ties):
                    yield with_columns(packed(ties, bucket_of(mix(ties["key"]), buckets), "ties"), names, types)

    def meet(table):
        ties = np.concatenate([unpacked(table, EDGE, "ties"), _joined(unpacked(table, EDGE, "ranges"))[1]])
        ties = np.unique(ties)
        return pa.table({"a": ties["key"].view(np.int64), "b": ties["node"]})

    names, types = ("bucket", "ranges", "ties"), (pa.int64(), pa.binary(), pa.binary())
    return (docs.select("text").mapInArrow(find, "bucket long, ranges binary, ties binary")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


class _Branch:
    """Part of a path: n-grams, branches below, and the sets that end or pass here."""

    __slots__ = ("grams", "below", "ends", "sets", "least", "most")

    def __init__(self, grams, ends=-1):
        self.grams, self.below, self.ends = grams, {}, ends
        self.sets, self.least, self.most = set(), 1 << 62, 0

    def passed(self, number, size):
        self.sets.add(number)
        self.least, self.most = min(self.least, size), max(self.most, size)


class PrefixTree:
    """Sets stored as paths of ordered n-grams, joined while they are added."""

    def __init__(self, universe: int, count: int, percent: int):
        self.top, self.percent = _Branch(np.zeros(0, np.int64)), percent
        self.parent, self.has, self.sizes = list(range(count)), np.zeros(universe, bool), [0] * count

    def find(self, number: int) -> int:
        while self.parent[number] != number:
            self.parent[number] = number = self.parent[self.parent[number]]
        return number

    def join(self, number: int, grams: np.ndarray) -> None:
        """Link a set with the stored ones that overlap it enough."""
        self.has[grams] = True
        size, walk = len(grams), [(branch, 0, 0) for branch in self.top.below.values()]
        while walk:
            branch, overlap, depth = walk.pop()
            if 100 * branch.most < self.percent * size or self.percent * branch.least > 100 * size:
                continue
            branch.sets = {self.find(s) for s in branch.sets}
            if branch.sets == {self.find(number)}:
                continue
            overlap += int(np.count_nonzero(self.has[branch.grams]))
            depth += len(branch.grams)
            left = size - int(np.searchsorted(grams, branch.grams[-1], "right"))
            if branch.ends >= 0 and self._enough(overlap, size + depth):
                self.parent[self.find(number)] = self.find(branch.ends)
            # A longer set below needs more overlap and can add at most what it has left.
            if self._enough(overlap + left, size + max(branch.least, depth + left)) or \
                    self._enough(overlap + min(left, branch.most - depth), size + branch.least):
                walk += [(below, overlap, depth) for below in branch.below.values()]
        self.has[grams] = False

    def _enough(self, overlap: int, sizes: int) -> bool:
        return 100 * overlap >= self.percent * (sizes - overlap)

    def add(self, number: int, grams: np.ndarray) -> None:
        """Store a set; sets are distinct."""
        branch, size, at = self.top, len(grams), 0
        while True:
            branch.passed(number, size)
            if at == size:
                branch.ends = number
                return
            below = branch.below.get(int(grams[at]))
            if below is None:
                below = branch.below[int(grams[at])] = _Branch(grams[at:], number)
                below.passed(number, size)
                return
            length = min(len(below.grams), size - at)
            differ = np.flatnonzero(below.grams[:length] != grams[at:at + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(below.grams):
                upper = _Branch(below.grams[:same])
                upper.sets, upper.least, upper.most = set(below.sets), below.least, below.most
                below.grams = below.grams[same:]
                upper.below[int(below.grams[0])] = below
                branch.below[int(grams[at])] = below = upper
            branch, at = below, at + same


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each of some distinct sets of n-gram hashes."""
    if not sets:
        return np.zeros(0, np.int64)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    tree = PrefixTree(len(count), len(sets), percent)
    paths = np.split(rank[gram], np.cumsum([len(s) for s in sets])[:-1])
    for number, path in enumerate(paths):
        path.sort()
        tree.join(number, path)
        tree.add(number, path)
    return np.array([tree.find(i) for i in range(len(sets))])


def _links(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Ties ``a``, ``b`` between linked sets that share a ``part``; ``members`` has ``part``, ``node``, ``doc_id``."""
    def join(table):
        reader, node, sets = WordReader(), [], []
        for batch in table.select(["node", "text"]).to_batches():
            for piece in text_pieces(batch):
                found = Sets(reader, piece["text"], size)
                # A row with the same id and another text is not the one looked for.
                for i in np.flatnonzero(found.node == piece["node"].to_numpy()):
                    node.append(found.node[i])
                    sets.append(found.gram[found.first[i]:found.first[i + 1]])
        node, at = np.unique(np.array(node, np.int64), return_index=True)
        return pa.table({"a": node, "b": node[linked([sets[i] for i in at], percent)] if len(node) else node})

    texts = mark_possible(docs.select("doc_id", "text"), members).where("possible")
    return (members.join(texts, "doc_id").select("part", "node", "text")
            .groupBy("part").applyInArrow(join, "a long, b long"))


def _linked_sets(members: DataFrame, docs: DataFrame, size: int, percent: int, part_grams: int) -> DataFrame:
    """``node`` and ``root`` of linked sets (``members``: candidate group ``root``, ``node``, ``doc_id``, ``n``)."""
    groups = members.groupBy("root").agg(F.ceil(F.sum("n") / part_grams).cast("int").alias("parts"))
    members = checkpointed(members.join(groups, "root"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    large = members.where("parts > 1").withColumn("own", part)
    if large.isEmpty():  # then every component lies in one part, tied to one node
        return (_links(members.withColumn("part", F.col("root")), docs, size, percent)
                .select(F.col("a").alias("node"), F.col("b").alias("root")))
    # A few members of a large group go to all of its parts and tie them together.
    pivots = (large.groupBy("root", "parts").agg(F.min_by("node", F.xxhash64("node", F.lit(1))).alias("x"),
                                                 F.min_by("node", F.xxhash64("node", F.lit(2))).alias("y"),
                                                 F.min_by("node", F.xxhash64("node", F.lit(3))).alias("z"))
              .select("root", F.explode(F.array_distinct(F.array("x", "y", "z"))).alias("node")))
    everywhere = (large.join(pivots, ["root", "node"])
                  .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    first = (members.where("parts = 1").withColumn("own", F.lit(0)).unionByName(large).unionByName(everywhere)
             .dropDuplicates(["root", "node", "own"]).withColumn("part", F.struct("root", "own", F.lit(0).alias("rest"))))
    ties = checkpointed(_links(checkpointed(first), docs, size, percent))
    # What is outside a large group's main component meets all of the group.
    roots = connected_components(ties.join(large.select(F.col("node").alias("a")).distinct(), "a", "left_semi"))
    label = (large.join(roots.withColumnRenamed("root", "label"), "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    main = (label.groupBy("root", "label").count().groupBy("root")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
    outside = label.join(main, "root").where("label <> main").drop("label", "main")
    blocks = outside.groupBy("root").agg(F.ceil(F.sum("n") / part_grams).cast("int").alias("rests"))
    outside = (outside.join(blocks, "root").withColumn("rest", F.pmod(F.xxhash64("node"), F.col("rests")).cast("int"))
               .drop("rests").withColumn("own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    inside = (large.join(blocks, "root").withColumn("rest", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
              .drop("rests"))
    second = checkpointed(outside.unionByName(inside).dropDuplicates(["root", "node", "own", "rest"])
                          .withColumn("part", F.struct("root", "own", "rest")))
    return connected_components(ties.unionByName(_links(second, docs, size, percent)))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, part_grams: int = 4_000_000) -> DataFrame:
    """Groups of documents whose sets of ``size``-word n-grams overlap by ``percent`` or more.

    Words are runs of anything but white space, A-Z count as small letters. A
    text with fewer words than ``size`` has one n-gram, all its words; one
    without words (or null) has none and links with nothing. All links count:
    no group or number of partners is capped. ``part_grams`` bounds the n-grams
    that one task compares.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included. Repeated rows link with each other; other columns are ignored. A
    row without ``doc_id`` takes part but names no component, unless all of its
    component lack one: then the result is null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = checkpointed(document_sets(docs, size))
    groups = connected_components(candidate_edges(docs, size, percent))
    known = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                              F.first("n_shingles").alias("n"))
    members = groups.union(groups.select("root", "root").distinct()).toDF("node", "root").join(known, "node")
    roots = _linked_sets(members, docs.where("doc_id is not null"), size, percent, part_grams)
    rows = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
