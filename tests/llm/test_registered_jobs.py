"""The text jobs with their production settings: which rows they learn from, their limits and their rules."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from socialpulse.llm import queries


def rest(key, divisor):
    return crc32(str(key).encode()) % divisor


def ascii_lower(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels", "pages", "benchmark")}


@pytest.mark.parametrize(
    "job, column, divisor, held, least",
    [(queries.document_toxicity, "toxic", 5, 0, 0.5), (queries.document_quality, "quality", 4, 2, 0.7)],
)
def test_held_out_labels_do_not_matter(spark, sf_small, tables, tmp_path, job, column, divisor, held, least):
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
    tables["documents"].write.parquet(f"{tmp_path}/documents.parquet")
    turned = F.when(remainder == held, 1 - F.col(column)).otherwise(F.col(column))
    tables["labels"].withColumn(column, turned).coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in job(spark, sf_small).collect()}
    assert {r.doc_id: r.score for r in job(spark, str(tmp_path)).collect()} == pytest.approx({k: r.score for k, r in got.items()}, abs=1e-6)
    assert all(r.held_out == (rest(k, divisor) == held) and r.predicted == (r.score >= least) for k, r in got.items())
    assert len(got) == tables["documents"].count()


def test_languages_of_held_out_documents_are_not_learned(spark, sf_small, tables, tmp_path):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    turned = tables["documents"].withColumn("lang", F.when(held, F.lit("xx")).otherwise(F.col("lang")))
    turned.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_languages(spark, sf_small).collect()}
    assert {r.doc_id: r.lang_pred for r in queries.document_languages(spark, str(tmp_path)).collect()} == {k: r.lang_pred for k, r in got.items()}
    assert all(r.held_out == (rest(k, 3) == 1) for k, r in got.items())
    known = {r.doc_id: r.lang for r in tables["documents"].where("lang IS NOT NULL").collect()}
    tested = [k for k in known if got[k].held_out]
    assert sum(got[k].lang_pred == known[k] for k in tested) >= 0.9 * len(tested)


def test_url_rules(spark, sf_small, tables):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = {r.page_id: r.url for r in tables["pages"].collect()}
    for row in queries.url_verdicts(spark, sf_small).collect():
        host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", urls[row.page_id]).groups()
        host = ascii_lower(host)
        fitting = [r for r in rules if (host + "/").endswith("." + r.split("/")[0] + "/") | (host == r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_exact_copies(spark, sf_small, tables):
    texts = {r.doc_id: ascii_lower(r.text) for r in tables["documents"].collect()}
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text].append(key)
    wanted = {k: (max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()}
    assert {r[0]: tuple(r)[1:5] for r in queries.exact_copies(spark, sf_small).collect()} == wanted


def test_benchmark_contamination(spark, sf_small, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    windows = defaultdict(set)
    for row in tables["benchmark"].collect():
        found = words(row.text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[i : i + 13])].add(row.item_id)
    sizes = {len(w) for w in windows}
    for row in queries.benchmark_contamination(spark, sf_small).join(tables["documents"].select("doc_id", "text"), "doc_id").collect():
        own, hit, items = words(row.text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(own[i : i + size])]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(items))
        assert row.contaminated == (0 < len(hit) and 20 * len(hit) >= len(own))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()


def test_source_mix(spark, sf_small, tables):
    rows = queries.source_mix(spark, sf_small).join(tables["documents"].select("doc_id", "source", "text"), "doc_id").collect()
    assert all(r.size == len((r.text or "").encode().split()) and 0 <= r.taken <= 2 * r.size for r in rows)
    taken, sizes, target = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows) and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    longest = {s: max(r.size for r in rows if r.source == s) for s in sizes}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)


def test_whole_pipeline(spark, sf_small, tables):
    packed = corpus_pipeline.run(spark, sf_small)
    used = {i for r in packed.select("doc_ids").collect() for i in r.doc_ids}
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "token packing" and os.environ["TOKENIZER_DIR"]
    judged = {r.doc_id: r.predicted for r in queries.document_quality(spark, sf_small).collect()}
    bad = {r.doc_id for r in queries.benchmark_contamination(spark, sf_small).where("contaminated").collect()}
    groups = {r.doc_id: r.component_id for r in queries.near_copies(spark, sf_small).collect()}
    assert used and not used & bad and len({groups[i] for i in used}) == len(used)
    # The pipeline learns from all labels, the report from three quarters of them.
    assert sum(judged[i] for i in used) >= 0.95 * len(used)
    assert packed.where("n_tokens > 2048 OR n_tokens < 1").isEmpty()
