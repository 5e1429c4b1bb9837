"""Near-duplicates, mixing, packing and page texts, on small tables made here."""

import os
import random
import time
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from socialpulse.llm import main_text, mix_sources, near_duplicates, pack_tokens
from socialpulse.llm.html_blocks import html_blocks
from socialpulse.llm.shingles import shingle_set, word_hashes


def edited(rng, words, share):
    return [f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def test_word_hashes_tell_words_apart_and_ignore_case():
    a, b, c = word_hashes("Tea\ttea\u00a0 ÄB  äb"), word_hashes(" tea"), word_hashes("x" * 3_000_000 + " tea")
    assert len(a) == 4 and a[0] == b[0] == c[1] and len(set(a.tolist())) == 4
    assert len(word_hashes(" \n ")) == 0 and len(shingle_set("a b c")) == 1 and len(shingle_set("a b c d e f")) == 2


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((6, 40, 300)))]
        texts += [" ".join(edited(rng, base, s)) for s in (0, 0, 0.01, 0.03, 0.05, 0.08)]
    texts += [None, "", " \t", "one", "ONE", "one two", texts[0].upper()]
    keys = list(range(5, 5 + len(texts)))
    rng.shuffle(keys)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    component = {k: k for k in keys}
    links = [(keys[i], keys[j]) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == component
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in zip(keys, sets)}
    assert all(r.kept == (r.component_id == k) for k, r in got.items())
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values())) and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_a_key_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()} == {(None, None, True), (3, 3, True)}


def targets(sizes):
    """By dealing the excess of full sources to the others again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / sum(weights[s] for s in rest)
        over = [s for s in rest if level * weights[s] > 2 * sizes[s]]
        if not over:
            return full | {s: level * weights[s] for s in rest}
        full |= {s: 2.0 * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice((0, 3, 10, 40))), rng.choice(("b", "a", "c", "c", "c", "é", None))) for i in range(2000)] + [(9999, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    got = mix_sources.mix_sources(docs).collect()
    again = mix_sources.mix_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again} and len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
    want = targets(sizes)
    assert all(abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - want[s]) <= 3 for s in sizes)
    assert mix_sources.mix_sources(docs.limit(0)).count() == 0


def test_documents_without_words_leave_no_gap_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mix_sources, "RANGES", 1)
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.choice((3, 10, 40, 200))), f"s{i % 30}") for i in range(450)]
    empty = [(1000 + i, None, f"s{i % 30}") for i in range(900)]
    taken = [
        {r.doc_id: r.taken for r in mix_sources.mix_sources(spark.createDataFrame(part, "doc_id long, text string, source string")).where("size > 0").collect()}
        for part in (rows, rows + empty)
    ]
    assert taken[0] == taken[1]


def test_preferred_documents_are_likelier_in_the_mix(spark):
    docs = spark.createDataFrame([(i, "a b", s, 9.0 if i % 2 else 1.0) for i in range(1000) for s in "abc"], "doc_id long, text string, source string, liked double")
    mixed = mix_sources.mix_sources(docs, preference="liked").where("source = 'c'")
    shares = {r.liked: r.n for r in mixed.groupBy("liked").agg(F.avg("copies").alias("n")).collect()}
    assert shares[9.0] > shares[1.0] + 0.2


def test_longer_documents_are_likelier_in_the_mix(spark):
    docs = spark.createDataFrame([(i, "a b " * (9 if i % 2 else 1), s) for i in range(1000) for s in "abc"], "doc_id long, text string, source string")
    shares = {r.size: r.n for r in mix_sources.mix_sources(docs, size_effect=4).where("source = 'c'").groupBy("size").agg(F.avg("copies").alias("n")).collect()}
    assert shares[18] > shares[2] + 0.2


def test_best_fit_decreasing_against_a_plain_search():
    rng = random.Random(4)
    for capacity in (1, 7, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(200)]
        free, want = [], []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [f for f in free if f >= lengths[i]]
            want.append(min(fits) if fits else capacity)
            if fits:
                free.remove(min(fits))
            free.append(want[-1] - lengths[i])
        got = pack_tokens.best_fit_decreasing(lengths, capacity)
        assert sorted(i for s in got for i in s) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in s) for s in got) == sorted(free)


def test_packed_documents_come_back_whole(spark):
    texts = ["Tea for two.", "", None, "  spaces\n\n and 漢字 😀", "long " * 900, "Tea for two."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    rows = pack_tokens.pack_tokens(docs, length=64, batch_tokens=100).collect()
    parts = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == 64 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens <= 64
        for key, offset, start, end in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts.setdefault(key, []).append((offset, ids[start:end].tolist()))

    decode = pack_tokens.load_encoder(os.environ["TOKENIZER_DIR"]).decode
    got = {k: decode([i for _, ids in sorted(p) for i in ids]) for k, p in parts.items()}
    assert got == {i: t for i, t in enumerate(texts) if t}
    assert pack_tokens.pack_tokens(docs.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>
<{tag}><h1>Tea &amp; rivers</h1><p>The  river runs under <b>old</b> bridges,
while people walk home.<br>Slowly.<p>A second paragraph about tea, and more tea.</{tag}>
<div class="comments"><p>I do not agree with this at all, says a reader.</p></div><footer>&copy; Example</footer></body></html>"""


def test_blocks_of_broken_markup():
    assert [b.text for b in html_blocks("<p>a<b>b<p>c &lt;d&gt;<ul><li>e<li>f</ul>g <!-- h --><style>i</style><textarea>j</textarea> k < l")] == ["ab", "c <d>", "e", "f", "g k < l"]
    assert html_blocks(None) == html_blocks("") == html_blocks("<p> &nbsp; </p>") == []


def test_blocks_of_pages_without_head_and_body_tags():
    for start in ("<html><head><title>T</title><meta name=a>", "<title>T</title><style>i</style>", "<head><noscript><img src=a></noscript><link rel=b>"):
        for text in ("<article><p>Tea</article>", "<article>Tea</article>"):
            assert [(tuple(b.path)[:3], b.text) for b in html_blocks(f"<!DOCTYPE html>\n{start}\n{text}")] == [(("html", "body", "article"), "Tea")]
        assert [b.text for b in html_blocks(f"{start} Tea <b>and</b> rivers<p>More")] == ["Tea and rivers", "More"]


def test_formulas_and_objects_stay_in_their_sentence():
    page = "<p>If <math><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow></math>, see <object data=a><param name=b>the map</object> below.<p>More"
    assert [b.text for b in html_blocks(page)] == ["If x=1, see the map below.", "More"]


def test_main_text_of_sites_with_and_without_semantic_tags(spark):
    rows = [(1, "u", PAGE.replace("{tag}", "article")), (2, None, PAGE.replace("{tag}", "div")), (3, "u", None), (4, "u", ""), (1, "u", PAGE.replace("{tag}", "main"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    labeller = main_text.fit_labeller(pages)
    got = main_text.main_texts(pages, labeller).collect()
    want = "Tea & rivers\nThe river runs under old bridges, while people walk home. Slowly.\nA second paragraph about tea, and more tea."
    assert [(r.page_id, r.url, r.text) for r in got] == [(1, "u", want), (2, None, want), (3, "u", ""), (4, "u", ""), (1, "u", want)]
    assert all(r.n_chars == len(r.text) for r in got)
    short = PAGE.replace("{tag}", "article")
    for tag in ("<html>", "<head>", "</head>", "<body>", "</body>", "</html>"):
        short = short.replace(tag, "")
    assert [r.text for r in main_text.main_texts(pages.limit(1).withColumn("html", F.lit(short)), labeller).collect()] == [want]


def test_labeller_learns_from_texts_behind_long_styles(spark, monkeypatch):
    given, make = [], main_text.training_page
    monkeypatch.setattr(main_text, "training_page", lambda rng, texts: given.append(texts) or make(rng, texts))
    html = f"<head><style>{'p{margin:0}' * 5000}</style></head><body><p>Tea is served at four.<p>Rivers run under old bridges."
    main_text.fit_labeller(spark.createDataFrame([(html,), (html,), (None,)], "html string"), made=1)
    assert sorted(given[0]) == ["Rivers run under old bridges.", "Tea is served at four."]


def test_labeller_on_made_up_pages_not_trained_on():
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(5, 60))) + "." for _ in range(80)]
    labeller = main_text.BlockLabeller().fit([main_text.training_page(rng, texts) for _ in range(600)])
    pages = [main_text.training_page(rng, texts) for _ in range(100)]
    right = [g == bool(w) for found, (_, labels) in zip(labeller.label([p[0] for p in pages]), pages) for g, w in zip(found, labels)]
    assert np.mean(right) > 0.97


def test_long_white_space_is_packed_whole():
    encoder = pack_tokens.load_encoder(os.environ["TOKENIZER_DIR"])
    for text in ("tea" + " " * 2_000_000 + "river", "\n" * 2_000_000, "tea  and \n\n rivers"):
        ids = pack_tokens.token_ids(encoder.encode_ordinary, text)
        assert encoder.decode(ids.tolist()) == text
    assert ids.tolist() == encoder.encode_ordinary(text)


def test_deeply_nested_and_very_long_pages():
    start = time.process_time()
    labeller = main_text.BlockLabeller()
    for page, count in (("<div>word " * 12_000, 12_000), ("<div class='a b'>" * 12_000 + "tea", 1), ("<a>x" * 12_000, 1)):
        blocks = html_blocks(page)
        assert len(blocks) == count and len(labeller.label([blocks])[0]) == count
    assert time.process_time() - start < 20
