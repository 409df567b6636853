"""Operators over documents against plain Python, on small tables built here that hold odd rows."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardflow.llm.decontamination import BLOCK, PARAPHRASE, Space, common_subsequence, find_contamination, latent_basis
from cardflow.llm.language_model import discounts, log_probabilities
from cardflow.llm.language_model import train as train_model
from cardflow.llm.licences import dice, find_licences
from cardflow.llm.packing import pack, token_pieces
from cardflow.llm.repeats import remove_repeats
from cardflow.llm.sharding import shard_documents
from cardflow.llm.similar_documents import similar_documents
from cardflow.llm.token_files import read_token_files, write_token_files
from cardflow.llm.tokens import tokenizer_file
from cardflow.llm.toxicity import toxicity, train

SCHEMA = "doc_id long, text string, lang string, removed int, size string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "né", "lu", "ko", "."], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, a long text, and odd rows."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([1, 3, 4, 5, 6, 40, 120])) for _ in range(60)]
    base = prose(rng, 100).split()
    for i in range(8):
        near = list(base)
        near[i * 9] = "changed"
        texts.append(" ".join(near))
    texts += [texts[10]] * 5 + [texts[7] + " " + texts[20] + " tail", prose(rng, 30_000), texts[20].upper()]
    out = [(i, t, None, 1, "x") for i, t in enumerate(texts)]
    return [*out, (900, None, None, None, None), (901, "", "en", 2, "y"), (902, " \t\n", "en", 2, "y"), out[12], out[12]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_documents_equal_brute_force(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = similar_documents(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i]) for i in sets}
    assert similar_documents(none).count() == 0


def test_repeats_equal_brute_force(docs, rows, none):
    first, want = {}, {}
    for i, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        data = (text or "").encode()
        lost = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                lost.update(range(k, k + 50))
        want[i] = bytes(b for k, b in enumerate(data) if k not in lost)
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert all(bytes(r["text"]) == want[r["doc_id"]] for r in got)
    assert all(len((t or "").encode()) - sum(s["end"] - s["start"] for s in r["removed"]) == len(r["text"]) for r in got for i, t, *_ in rows if i == r["doc_id"])
    assert remove_repeats(none).count() == 0


def test_shards_are_near_equal_and_slots_gapless(spark, docs, rows, none):
    big = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "one hot text").otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") % 4).cast("int"))).alias("text"))
    got = shard_documents(big, 7, rows_per_task=300).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 6000 and len(sizes) == 7 and sizes.max() <= 1.03 * sizes.mean() and sizes.min() >= 0.97 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert got["size"].sum() == sum(16 + (12 if i % 3 == 0 else 64 * (i % 4)) for i in range(6000))
    assert shard_documents(docs, 4).count() == len(rows) and shard_documents(none, 4).count() == 0


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ODD_WORDS = "Don't He's <|endoftext|>, <|ENDOFTEXT|> ...a, 5. x\x1cy É, ß. a.. İ '. Å b c ,"


def as_ids(data) -> list[int]:
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


def test_token_files_round_trip(spark, docs, rows, none, encode, tmp_path):
    table = docs.union(spark.createDataFrame([(-5, ODD_WORDS, None, 0, "")], SCHEMA))
    write_token_files(table, f"file://{tmp_path}/ids", tokenizer_file(), end_id=1)
    got = sorted(read_token_files(spark, f"file://{tmp_path}/ids").collect(), key=lambda r: r["start"])
    texts = {i: t for i, t, *_ in rows} | {-5: ODD_WORDS}
    start = 0
    for r in got:
        assert r["start"] == start and as_ids(r["ids"]) == [*encode(texts[r["doc_id"]]), 1]
        start += len(r["ids"]) // 4
    assert [r["doc_id"] for r in got] == sorted([-5, *(i for i, *_ in rows)])
    write_token_files(none, f"file://{tmp_path}/none", tokenizer_file(), end_id=1)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_packing_places_every_piece_once(docs, rows, none, encode):
    got = pack(token_pieces(docs, tokenizer_file(), 0, 64), 64).toPandas()
    texts = {i: t for i, t, *_ in rows}
    for (doc, start), same in got.groupby(["doc_id", "start"]):
        assert all(as_ids(x) == [*encode(texts[doc]), 0][start : start + 64] for x in same["ids"])
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert got["length"].sum() == sum(len(encode(t)) + 1 for _, t, *_ in rows)
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 64 + 1
    assert pack(token_pieces(none, tokenizer_file(), 0, 64), 64).count() == 0


def test_language_model_beats_word_counts(spark, none):
    rng = random.Random(5)
    follow = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def chain(n):
        out = [rng.choice("abcdefgh")]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    model = train_model(spark.createDataFrame([(chain(30),) for _ in range(300)], "text string"))
    single = log_probabilities(spark.createDataFrame([(i, w) for i, w in enumerate([*"abcdefgh", "", "unseen"])], "doc_id long, text string"), model).toPandas()
    ends = log_probabilities(spark.createDataFrame([(1, chain(200)), (2, None), (3, "")], "doc_id long, text string"), model).toPandas().set_index("doc_id")
    assert ends.score[1] > ends.base_score[1] + 50 and ends.score[2] == ends.score[3] and ends.n_tokens[2] == 1
    assert (single.score < 0).all() and single.score[9] == single.score.min() and single.n_known[9] == 1
    assert log_probabilities(none, train_model(none)).count() == 0


def test_language_model_uses_more_than_one_word_before(spark):
    rng = random.Random(6)

    def text(right: bool) -> str:
        """Each word follows from the two before it; the pairs of words alone are all as usual."""
        out = [rng.randrange(6), rng.randrange(6)]
        while len(out) < 60:
            out.append((out[-1] + out[-2]) % 6 if right else rng.randrange(6))
        return " ".join(f"w{x}" for x in out)

    docs = spark.createDataFrame([(text(True),) for _ in range(400)], "text string")
    pair = spark.createDataFrame([(1, text(True)), (2, text(False))], "doc_id long, text string")
    scores = {n: {r["doc_id"]: r["score"] for r in log_probabilities(pair, train_model(docs, n) if n else train_model(docs)).collect()} for n in (0, 2, 4)}
    assert scores[0][1] > scores[0][2] + 30 and scores[4][1] > scores[4][2] + 30
    assert scores[0][1] > scores[2][1] + 20


def plain_trigram_scores(training, texts):
    """log10 probabilities by interpolated modified Kneser-Ney over runs of three words."""

    def sequence(text):
        return ["<", "<", *words(text), ">"]

    runs = collections.Counter(tuple(s[i : i + 3]) for s in map(sequence, training) for i in range(len(s) - 2))
    pairs = collections.Counter(r[1:] for r in runs)
    levels = [collections.Counter(p[1:] for p in pairs), pairs, runs]
    found = [discounts(np.array([sum(n == k for n in level.values()) for k in (1, 2, 3, 4)])) for level in levels]
    following = [collections.defaultdict(list) for _ in levels]
    for level, by in zip(levels, following):
        for run, n in level.items():
            by[run[:-1]].append(n)

    def probability(run):
        level, d = levels[len(run) - 1], found[len(run) - 1]
        after = following[len(run) - 1][run[:-1]]
        lower = probability(run[1:]) if len(run) > 1 else 1 / (len(levels[0]) + 1)
        if not after:
            return lower
        return (max(level[run] - d[min(level[run], 3)], 0) + sum(d[min(n, 3)] for n in after) * lower) / sum(after)

    return [sum(math.log10(probability(tuple(s[i : i + 3]))) for i in range(len(s) - 2)) for s in map(sequence, texts)]


def test_language_model_equals_a_plain_one(docs, rows):
    training = [t for i, t, *_ in rows if i % 3]
    got = sorted(log_probabilities(docs, train_model(docs.where("doc_id % 3 != 0"))).collect(), key=lambda r: (r["doc_id"], r["score"]))
    same = sorted(zip([i for i, *_ in rows], plain_trigram_scores(training, [t for _, t, *_ in rows])))
    assert [r["doc_id"] for r in got] == [i for i, _ in same]
    assert np.allclose([r["score"] for r in got], [x for _, x in same], rtol=1e-9)


def test_language_model_takes_little_room_for_new_runs(spark):
    rng = random.Random(9)
    # Made-up texts in which nearly every two words are together for the first time.
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(500)) for _ in range(400)]
    model = train_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    runs = len({r for t in texts for s in [t.split()] for r in zip(s, s[1:], s[2:])})
    files = [os.path.join(model.folder, name) for name in os.listdir(model.folder)]
    assert sum(map(os.path.getsize, files)) < 16 * runs


def test_toxicity_learns_held_out_texts(spark, none):
    rng = random.Random(8)
    # Invented insults stand for toxic words.
    texts = [(i, prose(rng, 40) + (" grobblehead grobbler." if i % 5 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train(docs.where("doc_id < 600"), labels)
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    got = docs.where("doc_id >= 600").union(odd).select("doc_id", toxicity(model, F.col("text")).alias("score")).toPandas()
    assert all((s >= 0.5) == (i % 5 == 0 and i < 1000) for i, s in zip(got.doc_id, got.score))
    assert 0 <= toxicity_of_nothing(none, labels) <= 1


def toxicity_of_nothing(none, labels) -> float:
    return float(train(none, labels).scores(pa.array([""]))[0])


def test_licence_notices_are_found_in_place(spark, none):
    text = "Some prose.\nreleased under the  MIT license\nMore prose about the work"
    got = find_licences(spark.createDataFrame([(1, text), (2, "prose under the terms of nothing"), (3, None), (None, text)], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["licence"]) for r in got if r["doc_id"]] == [(1, "MIT")] and len(got) == 2
    assert "MIT" in text.encode()[got[0]["start"] : got[0]["end"]].decode()
    assert dice({1, 2, 3}, {2, 3, 4}) == 2 / 3 and find_licences(none).count() == 0


def test_contamination_finds_copies_and_paraphrases_only(spark, none):
    rng = random.Random(9)
    items = [(i, prose(rng, n)) for i, n in enumerate([15, 30, 60, 100, 40])]
    half = items[4][1].split()
    for k in range(0, 30, 6):
        half[k] = "other"
    docs = [(i, f"{prose(rng, 50 + 7 * i)} {t} {prose(rng, 20)}") for i, t in items[:4]]
    docs += [(4, prose(rng, 33) + " " + " ".join(half)), (5, prose(rng, 900)), (6, None), (7, "")]
    benchmark = spark.createDataFrame([*items, (None, "x"), (9, None)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(table, benchmark).collect()} == {(i, i) for i in range(5)}
    assert find_contamination(table, benchmark.limit(0)).count() == 0 and find_contamination(none, benchmark).count() == 0


def test_contamination_finds_copies_with_other_rare_words(spark):
    rng = random.Random(12)
    # Made-up items: three quarters common words, the rest words of one item alone.
    items = [(i, " ".join(f"rare{i}x{k}" if k % 4 == 1 else rng.choice(["ta", "ri", "mo", "lu", "ko", "né"]) + rng.choice("aeiou") for k in range(40))) for i in range(30)]
    docs = [(i, f"{prose(rng, 40 + i)} {re.sub('rare', 'other', t)} {prose(rng, 30)}") for i, t in items]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_contamination_finds_copies_beside_words_of_many_items(spark):
    rng = random.Random(13)
    # Made-up items: short ones of common words, and thousands of rarer ones on a few subjects.
    short = [(i, " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(18))) for i in range(30)]
    other = [(i, " ".join(f"w{i % 60}x{rng.randrange(40)}" for _ in range(30))) for i in range(100, 3100)]
    docs = []
    for i, t in short:
        beside = [f"w{i}x{rng.randrange(40)}" for _ in range(60)]
        docs.append((i, " ".join([*beside[: 20 + i], t, *beside[20 + i :]])))
    docs += [(1000 + i, " ".join(t for _, t in rng.sample(short, 3))[: 40 + i]) for i in range(200)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(short + other, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.where("doc_id < 1000").collect()} == {(i, i) for i, _ in short}


def test_latent_cosine_picks_every_window_that_can_match_and_few_others():
    rng = np.random.default_rng(14)
    # Made-up words by frequency, and passages of up to three windows' blocks; two are nearly the same.
    weights = np.linspace(0.3, 9, 900)
    passages = [np.minimum(rng.exponential(150, n).astype(int), 899) for n in rng.integers(15, 33, 100)]
    passages[1] = np.append(passages[0][1:], 5)
    blocks = np.full(len(passages), 3)
    space = Space.of(np.arange(len(passages)), blocks, passages, weights, latent_basis(passages, weights))
    windows = np.minimum(rng.exponential(150, (400, 3 * BLOCK)).astype(int), 899)
    for window, p in zip(windows, passages):
        # The lightest words of a passage between the heaviest ones of others.
        lightest = np.sort(p)[: int(np.ceil(PARAPHRASE * len(p)))]
        window[:] = rng.permutation(np.concatenate([lightest, 899 - window[len(lightest) :] // 9]))
    near = {(i // 3, p) for i, _, p, _ in space.candidates(windows.reshape(-1, BLOCK), len(weights)) if i % 3 == 0}
    can = {(i, p) for i, w in enumerate(windows) for p, words in enumerate(passages)
           if sum(min((w == x).sum(), (words == x).sum()) for x in set(words.tolist())) >= PARAPHRASE * len(words)}
    assert {(i, i) for i in range(len(passages))} <= can <= near
    assert len(near) < 0.2 * len(windows) * len(passages)


def test_common_subsequence_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, before, folder)
        assert docs.columns == before.columns, name
    assert corpus_pipeline.run(spark, folder).agg(F.max("offset")).first()[0] < corpus_pipeline.SEQUENCE_TOKENS


def test_queries_return_their_digests(spark):
    from cardflow.llm.repeats import repeated_passages
    from cardflow.llm.sharding import byte_balanced_shards

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in byte_balanced_shards(spark, folder).collect())
    whole = [r for r in repeated_passages(spark, folder).collect() if not r["n_removed"]]
    assert whole and all(r["kept_sha256"] == hashlib.sha256(texts[r["doc_id"]]).hexdigest() for r in whole)
