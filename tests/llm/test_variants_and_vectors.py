"""SimHash groups, spelling variants and whitening against plain versions of them."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from socialpulse.llm import simhash, spelling_variants, whitening
from socialpulse.sources.scratch import ScratchTables


def components(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = low
    return smallest


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_whole_texts(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \n", "Tea", "TEA for", "a b c", "ÄB äb   x y"]
    texts += [rng.choice(" \t").join(rng.choice(("Ab", "c", "dé", "x" * 90)) for _ in range(n)) for n in (3, 4, 50, 400)]
    for size in (1 << 20, 30):
        monkeypatch.setattr(simhash, "_PIECE_BYTES", size)
        assert [simhash.fingerprint(t.encode() if t is not None else None) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("most_paired", [64, 1])
def test_links_join_all_fingerprints_within_two_bits(spark, monkeypatch, most_paired):
    monkeypatch.setattr(simhash, "MOST_PAIRED", most_paired)
    rng = random.Random(5)
    prints = {0, 3, 1 << 63}
    for _ in range(12):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(15)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash._links(spark.createDataFrame([(p,) for p in prints], "print long"), ScratchTables(spark, "test"))
    got = components(prints, [(r.a, r.b) for r in found.collect()])
    near = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert len(near) > 50 and got == components(prints, near)


def test_simhash_duplicates(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "ONE", "one two"]
    for _ in range(8):
        words = [f"w{rng.randrange(900)}" for _ in range(300)]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(words[:150] + ["new"] + words[150:]), " ".join(words).upper()]
    keys = rng.sample(range(100, 900), len(texts))
    prints = {k: plain_fingerprint(t) for k, t in zip(keys, texts)}
    wanted = components(keys, [(a, b) for a, b in combinations(keys, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumn("print", F.lit("clash")).withColumn("list", F.lit(1))
    got = simhash.simhash_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", wanted[k]) for k in keys}
    assert len(set(wanted.values())) < len(keys) - 8
    twice = simhash.simhash_duplicates(docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert twice.count() == 2 * len(keys) + 1 and twice.where("component_id IS NULL").count() == 0
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [256, 3])
def test_spelling_variants_against_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(400)} | {"engineering", "enginering", "engineeringg", "x\U0001f600y", "x\U0001f600"}
    n = {w: rng.choice((2, 3, 30, 35, 400, 5000)) for w in words}
    near = {w: [v for v in words if v != w and one_edit(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    counts = spark.createDataFrame([*n.items(), (None, 9), ("", 9)], "word string, n long").withColumn("shorter", F.lit("clash"))
    got = {r.word: r for r in spelling_variants.spelling_variants(counts).collect()}
    assert {w: r.n_near for w, r in got.items()} == {w: len(v) for w, v in near.items()}
    assert {w: (r.form, r.root, r.n, r.form_n) for w, r in got.items()} == {w: (form[w], root(w), n[w], n.get(form[w])) for w in words}
    assert spelling_variants.spelling_variants(counts.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    long_run = "Z" * 300_000
    docs = spark.createDataFrame([("Letters2letters ÀÉÎÕÜßÿ",), (f"letters_ÀÉÎÕÜßÿ short {long_run}",), (long_run.lower(),), (None,), ("",)], "text string")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs).collect()}
    assert got == {"letters": 3, "ÀÉÎÕÜßÿ": 2, long_run.lower(): 2}
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs)).count() == 3


@pytest.mark.parametrize("values", [[3.0], [2.0] * 5, np.linspace(50, 51, 40), [1.0] * 20 + [2.0] * 25, [0.0] * 4 + list(range(9)), 10.0 ** -np.arange(12)])
def test_spectral_components(values):
    values = np.sort(np.asarray(values, dtype=float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))
    matrix = q * values @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.spectral_components(matrix)
    assert np.abs(found - values).max() < 1e-13 * values[0] * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values[0] * len(values)


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(6)
    rows = (rng.standard_normal((300, 6)) * (1, 2, 3, 4, 5, 0) + 0.25).tolist()
    odd = [None, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6, [1.0] * 3, []]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd + rows[:10])], "vec_id long, embedding array<double>").withColumn("key", F.lit("clash"))
    got = whitening.whiten(table, components=4).toPandas()
    used = rows + rows[:10]
    x = np.floor(64 * np.array(used)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    assert len(got) == 4 * n and set(got["vec_id"]) == set(range(300)) | set(range(306, 316)) and set(got["n"]) == {n}
    deviation = dict(zip([*range(300), *range(306, 316)], ((n * x - sums) ** 2).sum(axis=1)))
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-10
    for component, part in got.groupby("component"):
        plain = (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        mine = part.sort_values("vec_id")["whitened"].to_numpy()
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-9
        assert np.allclose(part["explained"], values[-component] / values.sum())


def test_whitening_of_vectors_that_hardly_vary_or_are_huge(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [])], schema)).count() == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (None, [0.0, 0.0])], schema)).collect()
    assert sorted((r.vec_id or 0, round(r.whitened, 6), r.component) for r in huge) == [(0, 0.0, 1), (1, round(1.5**0.5, 6), 1), (2, -round(1.5**0.5, 6), 1)] or (
        sorted((r.vec_id or 0, round(-r.whitened, 6)) for r in huge) == [(0, 0.0), (1, round(1.5**0.5, 6)), (2, -round(1.5**0.5, 6))]
    )
