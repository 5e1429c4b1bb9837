"""Steps of the corpus pipeline on rows whose keys are missing or repeated.  Texts are made up for the tests."""

import random

import corpus_pipeline

rng = random.Random(5)
GOOD = [" ".join(rng.choice("the river runs under old stone bridges while people walk home".split()) for _ in range(50)) + "." for _ in range(60)]
JUNK = [" ".join(f"{w.upper()}%%%" for w in text.split()) for text in GOOD]
COLUMNS = "doc_id long, text string, source string"


def kept(step, spark, rows, root=""):
    docs = spark.createDataFrame([(*row, "a") for row in rows], COLUMNS)
    return sorted(((r.doc_id, r.text) for r in step(spark, docs, str(root)).collect()), key=str)


def test_quality_and_contamination_are_judged_row_by_row(spark, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    known = [(i, (JUNK, GOOD)[i % 2][i // 2]) for i in range(100)]
    odd = [(None, GOOD[50]), (None, JUNK[50]), (200, GOOD[51]), (200, JUNK[51])]
    want = [row for row in known + odd if "%" not in row[1]]
    assert kept(corpus_pipeline.keep_good, spark, known + odd, tmp_path) == sorted(want, key=str)

    spark.createDataFrame([(1, JUNK[50]), (2, JUNK[51])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    other = [(None, "tea for two"), (200, "two for tea")]
    assert kept(corpus_pipeline.drop_contaminated, spark, odd + other, tmp_path) == sorted(other, key=str)


def test_similar_rows_without_a_key_go_and_different_ones_with_the_same_key_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(None, a), (None, a + " x"), (7, b), (7, c), (9, b), (3, c + " x"), (8, None)]
    *named, unnamed = kept(corpus_pipeline.keep_one_of_similar, spark, rows)
    assert named == [(3, c + " x"), (7, b), (8, None)] and unnamed in rows[:2]
