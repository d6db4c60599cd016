"""Toxic passages as maximum-scoring segments.

Every word has the log-odds of appearing in toxic rather than in clean texts,
shrunk towards zero by a Dirichlet prior. One scan over a text finds all maximal
segments whose words add up to more than those of any extension. How high the
best segment of a clean text gets by chance follows an extreme-value law; it
turns a segment's score and the text's length into a significance. A text's
probability follows from its most significant segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import WordReader, mix, text_pieces
from smogwatch.session import checkpointed


@dataclass
class ToxicityModel:
    """Words' log-odds and how segment scores translate into probabilities."""

    words: np.ndarray     # hashes of words with a score of their own, sorted
    scores: np.ndarray
    drift: float          # score of any other word
    decay: float          # of the extreme-value law: chance of a score falls by exp(-decay * score)
    scale: float
    slope: float          # of the logistic curve over a text's best evidence
    offset: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (start, end, sum), in linear time.

    Each stored segment keeps the sum before it and up to its end, and which of the earlier
    ones is the nearest with less before it. A new positive score joins the segments behind
    it as long as that makes a higher sum.
    """
    before = np.cumsum(scores) - scores
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, left, right = at, float(before[at]), float(before[at] + scores[at])
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= left:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < right:
            start, _, left, _, further = found[lower]
            del found[lower:]
            lower = further
        found.append((start, at + 1, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def log_odds(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int, prior: float) -> np.ndarray:
    """Log-odds ratio of each word, with a Dirichlet prior in proportion to its overall use."""
    share = prior * (toxic + clean) / (all_toxic + all_clean)
    a, b = toxic + share, clean + share
    return np.log(a / (all_toxic + prior - a)) - np.log(b / (all_clean + prior - b))


def surprise(toxic: np.ndarray, clean: np.ndarray, expected: float) -> np.ndarray:
    """Minus the log of the chance (at most) that a word lands in toxic texts that often."""
    total = toxic + clean
    share = toxic / total
    rest = np.where(clean > 0, (1 - share) * np.log(np.where(clean > 0, 1 - share, 1) / (1 - expected)), 0)
    return np.where(share > expected, total * (share * np.log(np.maximum(share, 1e-9) / expected) + rest), 0)


def _evidence(model: ToxicityModel, segments: list[tuple[int, int, float]], length: int) -> list[float]:
    """Significance of each segment: minus the log of how many as high a clean text of that length has."""
    return [model.decay * total - np.log(model.scale * max(length, 1)) for _, _, total in segments]


def _scored(model: ToxicityModel, texts: pa.Array, reader: WordReader):
    """Per text, its segments and the number of its words."""
    words = reader.read(texts, lower=True)
    at = np.minimum(np.searchsorted(model.words, words.hash), max(len(model.words) - 1, 0))
    scores = np.full(len(words), -model.drift)
    if len(model.words):
        known = model.words[at] == words.hash
        scores[known] = model.scores[at[known]]
    for first, last in zip(words.first, words.first[1:]):
        part = scores[first:last]
        yield (maximal_segments(part) if len(part) and part.max() > 0 else []), int(last - first)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, prior: float = 20.0,
                   drift: float = 0.1) -> ToxicityModel:
    """Fit the model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); of these rows at most
    ``max_labels`` are used, chosen by a hash of their id. A word counts once for
    each pair of neighbours it stands between, so copies of a text don't add up,
    and places that clean texts have too count as clean. A word gets a score of
    its own if chance would give less than one such word in the whole
    vocabulary; all others get ``-drift``. Without labels of both kinds nothing
    is learned and every score is low.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_labels rows of two numbers

    def places(batches):
        reader = WordReader(letters=True)
        for batch in batches:
            for piece in text_pieces(batch):
                words = reader.read(piece["text"], lower=True)
                around = np.concatenate([[np.uint64(0)], words.hash, [np.uint64(0)]])
                around = mix(around[:-2], 10) + mix(around[2:], 11)
                toxic = piece["toxic"].to_numpy()[words.text]
                seen = np.unique(np.rec.fromarrays([words.hash, around, toxic], names="word,around,toxic"))
                yield pa.RecordBatch.from_arrays([pa.array(seen["word"].view(np.int64)),
                                                  pa.array(seen["around"].view(np.int64)), pa.array(seen["toxic"])],
                                                 ["word", "around", "toxic"])

    counts = checkpointed(texts.mapInArrow(places, "word long, around long, toxic int").groupBy("word", "around")
                          .agg(F.min("toxic").alias("toxic")).groupBy("word")
                          .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    all_toxic, all_clean, vocabulary = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), drift, 1.0, 1.0, 1.0, -5.0)
    if not all_toxic or not all_clean:
        return nothing
    expected = all_toxic / (all_toxic + all_clean)
    # Even a word that only toxic texts have needs this many places.
    least = np.log(vocabulary) / -np.log(expected)
    table = counts.where(F.col("toxic") >= float(least)).toPandas()  # bounded by the labelled texts' length
    toxic, clean = table["toxic"].to_numpy(), table["clean"].to_numpy()
    use = np.flatnonzero(surprise(toxic, clean, expected) >= np.log(vocabulary)) if len(table) else np.zeros(0, int)
    if not len(use):
        return nothing
    words = table["word"].to_numpy().view(np.uint64)
    use = use[np.argsort(words[use])]
    scores = log_odds(toxic[use], clean[use], all_toxic, all_clean, prior)
    return _calibrated(ToxicityModel(words[use], scores, drift, 1.0, 1.0, 1.0, 0.0), texts)


def _calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts and the logistic curve to all of them."""
    def best(batches):
        reader = WordReader(letters=True)
        for batch in batches:
            for piece in text_pieces(batch):
                top = [(max((s for _, _, s in segments), default=0.0), length)
                       for segments, length in _scored(model, piece["text"], reader)]
                yield pa.RecordBatch.from_arrays([piece["toxic"], pa.array([s for s, _ in top], pa.float64()),
                                                  pa.array([n for _, n in top], pa.int64())], ["toxic", "best", "length"])

    seen = texts.mapInArrow(best, "toxic int, best double, length long").toPandas()  # one row per label used
    clean = seen[seen["toxic"] == 0]
    # Chance segments of clean texts: how many there are per word, and how fast they get rarer with their score.
    chance = int((clean["best"] > 0).sum()) + 1
    model.scale = chance / (float(clean["length"].sum()) + 1)
    model.decay = chance / (float(clean["best"].sum()) + 1)
    x = (model.decay * seen["best"] - np.log(model.scale * np.maximum(seen["length"], 1))).to_numpy()
    x, y = np.where(seen["best"] > 0, x, np.minimum(x, 0)), seen["toxic"].to_numpy()
    weights, points = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):  # Newton steps of a logistic fit, slightly ridged
        p = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        hessian = points.T @ (points * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
        weights += np.linalg.solve(hessian, points.T @ (y - p) - 0.1 * weights)
    model.slope, model.offset = float(max(weights[0], 0)), float(weights[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text.

    Returns ``doc_id``, ``score`` (0 to 1, higher for likelier toxic) and
    ``passages``: ``start`` and ``end`` (in words), ``total`` and ``evidence`` of
    each segment that a clean text would not have by chance. An empty or null
    text has no passages and the lowest score. Only ``text`` is looked at.
    """
    def score(batches):
        reader = WordReader(letters=True)
        for batch in batches:
            for piece in text_pieces(batch):
                scores, passages = [], []
                for segments, length in _scored(model, piece["text"], reader):
                    evidence = _evidence(model, segments, length)
                    best = max(evidence, default=min(0.0, -np.log(model.scale * max(length, 1))))
                    scores.append(1 / (1 + np.exp(-np.clip(model.slope * best + model.offset, -30, 30))))
                    passages.append([{"start": s, "end": e, "total": t, "evidence": v}
                                     for (s, e, t), v in zip(segments, evidence) if v > 0])
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(scores, pa.float64()),
                                                  pa.array(passages, kind)], ["doc_id", "score", "passages"])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("total", pa.float64()),
                               ("evidence", pa.float64())]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, "
               "passages array<struct<start: int, end: int, total: double, evidence: double>>")
