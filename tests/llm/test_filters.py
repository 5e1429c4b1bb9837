"""Filters of text for training, on small tables made here.  Insults, passages and URLs are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from socialpulse.llm import decontaminate, exact_duplicates, language_id, quality_rules, toxicity, url_filter
from socialpulse.sources.scratch import ScratchTables

WORDS = {
    "en": "the quick river runs under old stone bridges while people walk slowly towards their homes".split(),
    "de": "der schnelle fluss fließt unter alten steinbrücken während menschen langsam nach hause gehen".split(),
}


def prose(rng, lang="en", words=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rng():
    return random.Random(3)


def test_exact_duplicates(spark):
    rows = [(1, "Tea"), (2, "tEA"), (3, "ÄB"), (4, "äb"), (5, None), (6, ""), (7, "alone"), (7, "alone"), (None, "tea"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep_id", F.lit("clash"))
    for slots in (1 << 27, 64):  # a filter that is too small gives more work, not other results
        got = sorted(exact_duplicates.exact_duplicates(docs, slots=slots).collect(), key=str)
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {
            (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True),
            (7, 7, 2, True), (None, 2, 3, False), (None, None, 1, True),
        }
        assert len(got) == len(rows)
    assert {r.text_sha256 for r in got if r.doc_id == 1} == {hashlib.sha256(b"tea").hexdigest()}
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_contamination_against_brute_force(spark):
    rng = random.Random(1)
    item = [f"w{rng.randrange(40)}" for _ in range(30)]
    items = [(1, " ".join(item)), (2, "Short, ITEM"), (3, None), (4, "--"), (5, " ".join(item[:14])), (None, "lonely")]
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(50)) for _ in range(8)]
    texts += [f"a b {' '.join(item[3:20])} c", " ".join(item[:12]), "a short item, short item b lonely", None, "", "... ", " ".join(item) * 3]
    docs = spark.createDataFrame([(i % 12, t) for i, t in enumerate(texts)], "doc_id long, text string")
    windows = {}
    for key, text in items:
        words = [w for w in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()]
        for i in range(max(1, len(words) - 12)):
            if words:
                windows.setdefault(tuple(words[i : i + 13]), set()).add(key)
    want = []
    for i, text in enumerate(texts):
        words, hit, found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split(), set(), set()
        for window, keys in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= keys
        names = ",".join(sorted(str(k) for k in found if k is not None))
        want.append((i % 12, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), 0 < len(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # A map of 7 bits lets nearly every word through; without broadcasts the windows are joined as a large benchmark's are.
        for bits, broadcast in ((decontaminate.MAP_BITS, threshold), (7, threshold), (7, "-1")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
            got = decontaminate.contamination(docs, benchmark, bits=bits).collect()
            assert sorted(map(tuple, got)) == sorted(want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_languages_of_texts_not_learned_from(spark, rng):
    learned = spark.createDataFrame([(i, prose(rng, lang), lang) for i in range(40) for lang in WORDS] + [(99, None, "xx"), (98, "text", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.language_dictionaries(learned, "text", "lang")
    assert set(dictionaries) == {"en", "de"}
    rows = [(i, prose(rng, lang, 20), lang) for i in range(20) for lang in WORDS] + [(50, None, "und"), (51, "12 !?", "und"), (52, prose(rng, "de", 9000), "de")]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), dictionaries).collect()
    assert [r.lang_pred for r in got] == [r[2] for r in rows]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify_languages(learned.select("doc_id", "text"), {}).collect()} == {"und"}


def test_dictionaries_draw_on_many_documents_and_count_copies_once(spark):
    own = [f"q{a}{b}" for a in "abcdefghij" for b in "abcdefghijklmno"]
    rows = [(i, "same header " * 100 + f"{word} " * 2000, "en") for i, word in enumerate(own)] + [(1000 + i, "copied words " * 500, "en") for i in range(300)]
    found = language_id.language_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang")["en"]
    assert len(found) <= language_id.DICTIONARY_BYTES and found.count(b"copied") < 60
    assert len({w for w in own if w.encode() in found}) > 100


def test_dictionaries_hold_a_fixed_number_of_parts_of_large_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 20)
    rows = spark.range(6000).selectExpr("translate(id, '0123456789', 'abcdefghij') text", "if(id < 5990, 'en', 'de') lang")
    found, again = (language_id.language_dictionaries(r, "text", "lang") for r in (rows, rows.repartition(5).unionByName(rows)))
    assert {lang: len(words.split()) for lang, words in found.items()} == {"en": 20, "de": 10} and again == found


def test_quality_rules_on_held_out_texts(spark, rng):
    def junk():
        return " ".join(w.upper() + "%%%" for w in prose(rng).split())

    rows = [(i, junk() if i % 4 == 0 else prose(rng), "kept") for i in range(200)] + [(500, None, "a"), (501, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(7, None), (None, 1)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels)
    got = {r.doc_id: r for r in judged.collect()}
    assert len(got) == len(rows)
    assert all(got[i].predicted == int(i % 4 > 0) for i in range(100, 200))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.predicted for r in quality_rules.judge_quality(docs, labels.limit(0)).collect()} == {1}


def test_rules_from_a_printed_tree():
    text = """Model with 1 trees
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 0 <= 0.2)
      Predict: 0.0
     Else (feature 0 > 0.2)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low, mid, high = (quality_rules.Bound("x", above, limit) for above, limit in ((False, 0.5), (True, 0.2), (True, 0.5)))
    assert set(quality_rules.tree_rules(text, ["x"])) == {(low,), (quality_rules.Bound("x", False, 0.2),), (low, mid), (high,)}


def test_toxicity_of_held_out_texts(spark, rng):
    def text(toxic):
        words = prose(rng).split()
        if toxic:
            words[5:5] = ["you", rng.choice(("grubfaced", "grubling", "idiot"))]
        return " ".join(words)

    rows = [(text(i % 5 == 0), float(i % 5 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, label double")
    model = toxicity.ToxicityModel(labelled, ScratchTables(spark, "test-toxicity"))
    assert any(t.startswith("grub") for t in model.terms)
    new = [(i, text(i % 2)) for i in range(60)] + [(100, None), (102, ""), (104, "12 ...")]
    scores = {r.doc_id: r.score for r in model.score(spark.createDataFrame(new, "doc_id long, text string"), "text", "doc_id").collect()}
    assert len(scores) == len(new) and all((s >= 0.5) == (i % 2 == 1) for i, s in scores.items())


def test_url_parts_and_rules(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/": "block"}
    rows = [
        ("http://B.A.org/x/1?q=/y#z", "b.a.org", "/x/1", "a.org/x/", "block"),
        ("http://a.org/X/", "a.org", "/X/", "org/", "allow"),
        ("http://forg/", "forg", "/", None, None),
        ("https://a.com?x", "a.com", "", None, None),
        ("x://u.com/a://b", "u.com", "/a://b", "com/", "block"),
        ("no scheme/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, r[0], "clash") for i, r in enumerate(rows)], "page_id long, url string, label string")
    got = sorted(url_filter.judge_urls(pages, rules).collect())
    assert [(r.host, r.path, r.rule) for r in got] == [r[1:4] for r in rows]
    assert all(r.verdict == w[4] if w[4] else r.verdict in ("allow", "block") for r, w in zip(got, rows))
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_trees_learn_from_labels(spark, rng):
    def url(bad):
        name = "".join(rng.choice("abcdefgh") for _ in range(8))
        return f"http://{name}-{rng.randrange(10**9)}.net/{rng.randrange(10**9)}?a={rng.randrange(99)}&b=2" if bad else f"http://{name}.net/news"

    labelled = spark.createDataFrame([(url(i % 2), float(i % 2)) for i in range(300)], "url string, label double")
    host, path = url_filter.split_url(F.col("url"))
    new = spark.createDataFrame([(i, url(i % 2)) for i in range(60)], "i long, url string").withColumns({"host": host, "path": path})
    assert all((r.block_score > 0.5) == (r.i % 2 == 1) for r in url_filter.UrlFilter(labelled).score(new).collect())


def test_exact_duplicates_in_many_shares(spark):
    rows = [(i, f"text {i % 40}") for i in range(100)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(exact_duplicates.exact_duplicates(docs, rows=n).collect()) for n in (1000, 30))
    assert one == many and len(many) == 101


def test_numbers_and_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ② ²"), (2, "tea"), (3, "12 _"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, {"en": b"tea and rivers"}).collect()}
    assert got == {1: "und", 2: "en", 3: "und", 4: "und"}


def test_url_filter_learns_in_spite_of_wrong_labels(spark):
    """Hosts and labels are made up; hosts with a long name full of digits are to be blocked."""
    rng = random.Random(9)

    def url(bad):
        host = "".join(rng.choice("0123456789abcdef" if bad else "aeioulmnrst") for _ in range(rng.randint(12, 20) if bad else rng.randint(5, 11)))
        return f"http://{host}.example/{rng.choice(('a', 'b'))}/{rng.randrange(99)}"

    rows = [(url(i % 2), float(i % 2 if rng.random() > 0.1 else 1 - i % 2)) for i in range(1500)]
    new = [(i, url(i % 2)) for i in range(400)]
    host, path = url_filter.split_url(F.col("url"))
    urls = spark.createDataFrame(new, "i int, url string").withColumn("host", host).withColumn("path", path)
    scored = url_filter.UrlFilter(spark.createDataFrame(rows, "url string, label double")).score(urls).collect()
    assert sum((r.block_score > 0.5) == (r.i % 2 == 1) for r in scored) >= 0.85 * len(scored)


def test_url_filter_reads_the_first_section_of_the_path(spark):
    pages = [(i, f"http://h{i}.com/{('fr', 'de')[i % 2]}/{i}") for i in range(400)] + [(i, f"http://h{i}.net/{('fr', 'de')[i % 2]}/{i}") for i in range(400, 500)]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), {"com/fr/": "allow", "com/de/": "block"}).collect()
    assert all(r.verdict == ("allow", "block")[r.page_id % 2] for r in judged)
