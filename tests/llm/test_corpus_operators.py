"""Corpus operators against brute force, on small rows made up for the tests."""

import collections
import os
import random
import re
import time
from math import lgamma

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.llm import line_dedup, mixing, ngram_join, packing, toxicity
from smogwatch.llm.components import connected_components
from smogwatch.llm.exact_dedup import exact_duplicates, single_spaced
from smogwatch.llm.language import identify_languages, learn_languages
from smogwatch.llm.quality import keep_good, score_quality
from smogwatch.llm.repeats import remove_repeats
from smogwatch.llm.token_rollup import TokenRollup, count_tokens
from smogwatch.llm.tokens import piece_bounds, read_vocabulary, token_pieces

SCHEMA = "doc_id long, text string, lang string, source string, bucket string, shard int, node string"


def make_texts(seed: int = 1) -> list[tuple]:
    """Odd rows: copies, near copies, shared passages and lines, nulls, blanks, ties and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, lines = prose(45), [" ".join(prose(6)) for _ in range(5)]
    texts = [None, "", " \t\n ", "one", "one two", "One  TWO", "é à", "12 34", " ".join(prose(6000))]
    base = prose(300)
    for n in range(12):
        near = list(base)
        near[rng.randrange(300)] = "changed"
        texts += [" ".join(near), " ".join(prose(30) + passage + prose(n)), "\n".join([" ".join(prose(5)), *lines, ""])]
    texts += [texts[9], texts[9].replace(" ", "\n"), "\n".join(lines * 2), " ".join(passage * 2)]
    rows = [(100 - i if i % 2 else 100 + i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "x", 3, None)
            for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[10], rows[0], (None, texts[9], None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def place(doc_id):
    return -(1 << 63) if doc_id is None else doc_id


def test_repeats_match_brute_force(docs, rows, nothing):
    words = {(i, t): (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for (i, _), w in words.items():
        for at in range(len(w) - 19):
            key = tuple(w[at:at + 20])
            first[key] = min(first.get(key, (place(i), at)), (place(i), at))
    want = []
    for i, t, *_ in rows:
        w = words[i, t]
        gone = {at + k for at in range(len(w) - 19) if first[tuple(w[at:at + 20])] < (place(i), at) for k in range(20)}
        want.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=str) == sorted(want, key=str)
    assert remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("size,percent,part_grams", [(3, 90, 4_000_000), (5, 80, 500)])
def test_similar_documents_match_brute_force(docs, rows, nothing, size, percent, part_grams):
    sets = []
    for _, t, *_ in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, *_), x in zip(rows, label):
        if i is not None:
            least[x] = min(i, least.get(x, i))
    want = [(i, len(s), least.get(x, i)) for (i, *_), s, x in zip(rows, sets, label)]
    got = ngram_join.similar_documents(docs, size, percent, part_grams).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert ngram_join.similar_documents(nothing).count() == 0


def test_exact_duplicates_match_grouping(docs, rows, nothing):
    groups = collections.defaultdict(list)
    spaced = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    for i, t, *_ in rows:
        groups[spaced(t)].append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, keep[spaced(t)], len(groups[spaced(t)]), i == keep[spaced(t)]) for i, t, *_ in rows]
    texts = docs.withColumn("text", single_spaced(F.col("text")))
    assert sorted(map(tuple, exact_duplicates(texts).collect()), key=str) == sorted(want, key=str)
    assert exact_duplicates(nothing).count() == 0


def test_repeated_lines_go(docs, rows, nothing):
    def runs(lines):  # of three lines, or of fewer with 50 words
        parts = [(at, lines[at:at + n]) for n in (1, 2, 3) for at in range(len(lines) - n + 1)]
        return [(at, run) for at, run in parts if len(run) == 3 or sum(len(x.split()) for _, x in run) >= 50]

    first, lines = {}, {}
    for i, t, *_ in rows:
        lines[i, t] = [(k, x.strip(" ")) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")]
        for at, run in runs(lines[i, t]):
            key = tuple(x for _, x in run)
            first[key] = min(first.get(key, (place(i), at)), (place(i), at))
    want = []
    for i, t, *_ in rows:
        gone = {k for at, run in runs(lines[i, t]) if first[tuple(x for _, x in run)] < (place(i), at) for k, _ in run}
        want.append((i, None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone)))
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.select("doc_id", "text").collect()), key=str) == sorted(want, key=str)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_long_passages_on_few_lines_go(spark):
    one, two = " ".join(f"a{i}" for i in range(50)), "\n".join(" ".join(f"{x}{i}" for i in range(25)) for x in "bc")
    short = " ".join(f"d{i}" for i in range(49))
    texts = [f"{one}\nx\n{two}\ny\n{short}", one, f"p\n{two}\nq", f"r\n{short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "", 2: "p\nq", 3: texts[3]}


def test_mix_reaches_its_targets_and_repeats(spark, nothing):
    many = spark.range(6000).selectExpr("id as doc_id", "'ab' as text", "if(id < 4000, 'big', 'small') as source")
    mixed = mixing.mix_sources(many, {"big": 1, "small": 3}).groupBy("source").count()
    count = dict(mixed.collect())
    assert count["big"] == pytest.approx(1500, rel=0.1) and count["small"] == pytest.approx(4500, rel=0.1)
    assert dict(mixing.mix_sources(many.repartition(7), {"big": 1, "small": 3}).groupBy("source").count().collect()) == count
    assert mixing.mix_sources(nothing).count() == 0


def test_poisson_counts_follow_the_distribution(spark):
    """Against cumulative probabilities summed up by hand; a large rate takes no longer per step."""
    for rate in (0.3, 4.0, 900.0):
        k = np.arange(int(rate + 12 * rate ** 0.5 + 21))
        sums = np.cumsum(np.exp(-rate + k * np.log(rate) - np.array([lgamma(i + 1) for i in k])))
        rows = spark.range(500).select(((F.col("id") + 0.5) / 500).alias("u"))
        got = rows.select("u", mixing.poisson_count(F.lit(rate), F.col("u")).alias("n")).collect()
        assert [r.n for r in got] == [int((sums <= r.u).sum()) for r in got]
    count, = spark.range(1).select(mixing.poisson_count(F.lit(100_000.0), F.lit(0.5))).first()
    assert abs(count - 100_000) < 3


def test_tokens_equal_the_tokenizer_file(docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want += [(i, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(piece_bounds(len(ids), 100))]
    got = [(r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in token_pieces(docs, read_vocabulary(), 100).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_packing_has_no_gaps_and_round_trips(docs, nothing):
    vocabulary = read_vocabulary()
    placed = packing.pack_documents(docs, vocabulary, 256, shard_pieces=40).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 256
    assert placed.sequence_id.nunique() <= 1.1 * placed.length.sum() / 256 + 1
    sequences = packing.training_sequences(docs, docs.sparkSession.createDataFrame(placed), vocabulary, 256).toPandas()
    assert sum(len(ids) // 4 for ids in sequences.ids) == placed.length.sum()
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_segments_are_maximal():
    rng = random.Random(3)

    def split(scores):  # the best segment, then the same on both sides of it
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
                   default=(0,))
        return [] if best[0] <= 0 else [*split(scores[:best[2]]), round(best[0], 6), *split(scores[best[3]:])]

    for _ in range(200):
        scores = np.array([rng.choice([-3, -2, -1, 1.3, 2.1, 4.7]) for _ in range(rng.randint(1, 12))])
        assert sorted(round(t, 6) for _, _, t in toxicity.maximal_segments(scores)) == sorted(split(scores))


def test_segments_of_a_long_text_take_linear_time():
    scores = np.where(np.random.default_rng(1).random(1_000_000) < 0.1, 0.5, -0.1)
    began = time.process_time()
    assert len(toxicity.maximal_segments(scores)) > 10_000 and time.process_time() - began < 20


def test_toxic_words_are_learned(spark, nothing):
    rng = random.Random(5)
    common = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [(i, " ".join(rng.choices(common, k=60) + ["vile"] * (i % 4 == 0) + rng.choices(common, k=5)), int(i % 4 == 0))
             for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.3) == bool(toxic) for i, _, toxic in texts if i >= 300)
    empty = toxicity.learn_toxicity(docs, nothing.selectExpr("doc_id", "shard as toxic"))
    assert toxicity.score_toxicity(docs, empty).where("score between 0 and 0.3").count() == 400


def test_languages_are_told_apart(spark, docs, nothing):
    rng = random.Random(6)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "eit", "ver"]}
    made = spark.createDataFrame([(i, text(parts[lang]), lang) for i in range(200) for lang in [["aa", "bb"][i % 2]]],
                                 "doc_id long, text string, lang string")
    filters = learn_languages(made.where("doc_id < 100"))
    found = identify_languages(made.where("doc_id >= 100"), filters).join(made, "doc_id")
    assert found.where("lang_pred = lang and score between 0.5 and 1").count() == 100
    odd = {r.text: r.lang_pred for r in identify_languages(docs, filters).join(docs, "doc_id").collect()}
    assert odd[None] == odd[""] == odd["12 34"] == "und"
    assert identify_languages(docs, learn_languages(nothing)).where("lang_pred <> 'und'").count() == 0


def test_quality_counts_and_empty_input(docs, rows, nothing):
    got = collections.Counter((r.doc_id, r.n_words, r.n_repeat_words) for r in score_quality(docs).collect())
    want = collections.Counter()
    for i, t, *_ in rows:
        w = (t or "").encode().split()
        windows = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        want[i, len(w), len({k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)})] += 1
    assert got == want
    assert keep_good(docs).columns == docs.columns and keep_good(nothing).count() == 0


def test_copies_of_one_bad_text_reject_no_good_ones(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 7))) for _ in range(30)]
    good = [(i, " ".join(rng.choices(vocabulary, range(30, 0, -1), k=150)) + ".", "en") for i in range(200)]
    # Made up for the test: a third of all rows are one text in capitals.
    shout = " ".join("".join(rng.choices("ABCDEFGH", k=6)) for _ in range(160))
    docs = spark.createDataFrame([*good, *((i, shout, "en") for i in range(200, 300))], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_good(docs).select("doc_id").collect()) == list(range(200))


def test_texts_of_languages_without_reference_stay(spark):
    rng = random.Random(8)
    text = lambda letters: " ".join(rng.choices(["".join(rng.choices(letters, k=5)) for _ in range(30)], k=150))
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
    known = [(i, " ".join(rng.choices(words, k=150)), "en") for i in range(50)]
    others = [(50, text("opqrstuv"), "xx"), (51, text("opqrstuv"), None), (52, text("opqrstuv"), "en"), (53, "too short", "xx")]
    docs = spark.createDataFrame([*known, *others], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_good(docs).where("doc_id >= 50").collect()} == {50, 51}
    assert {r.doc_id for r in score_quality(docs).where("kept and doc_id >= 50").collect()} == {50, 51}


def test_rollup_applies_each_batch_once(spark, tmp_path):
    vocabulary, rollup = read_vocabulary(), TokenRollup(spark, str(tmp_path / "rollup"))
    make = lambda rows: count_tokens(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                     vocabulary, "v1")
    assert rollup.totals().count() == 0
    first = make([(1, "a b", "en", "s"), (2, "a", "en", "s"), (3, None, None, None)])
    assert rollup.commit("one", first) and not rollup.commit("one", first)
    assert rollup.commit("two", make([(2, "a b c", "en", "t")]), spark.createDataFrame([(1,)], "doc_id long"))
    assert sorted(map(tuple, rollup.totals().collect()), key=str) == [("t", "en", "v1", 1, 3), (None, None, "v1", 1, 0)]


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert connected_components(edges).where("root = 0").count() == 200
