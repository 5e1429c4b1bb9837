"""Word and hashtag rankings over post texts.

Two token rules exist:

* raw tokens (:func:`top_ten_words`): the staged JSON-literal text split on single
  spaces, quotes, escapes and empty tokens included, over rows of any kind whose text
  contains the keyword as a substring;
* words (:func:`top_meaningful_words` and relatives): maximal runs of Unicode
  letters, marks and digits of the decoded, lower-cased post text, over posts having
  the keyword as a whole word.

Token counts are two-phase hash aggregates, so a very frequent word is pre-counted in
every task and never concentrates raw tokens in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.records import string_array_field, string_field
from socialpulse.functions.text import hashtags, space_tokens, words
from socialpulse.operators.ranking import top_k, top_k_per_group
from socialpulse.operators.staging_sql import DECODED_POSTS_CTE, STAGED_EVENTS_CTE, unicode_lower_sql
from socialpulse.schemas import KEYWORD, STOP_WORDS
from socialpulse.sources.event_log import valid_lines


def excluded_words(keyword: str = KEYWORD, stop_words=STOP_WORDS) -> list[str]:
    """The stop list plus the keyword itself."""
    return sorted({keyword, *stop_words})


def keyword_token_counts(staged: DataFrame, keyword: str = KEYWORD, stop_words=STOP_WORDS) -> DataFrame:
    """Raw-token counts ``word, word_count`` of staged texts containing ``keyword``."""
    texts = staged.where(F.col("record_text").contains(keyword)).select("record_text")
    tokens = texts.select(F.explode(space_tokens(F.col("record_text"))).alias("word"))
    kept = tokens.where(~F.col("word").isin(excluded_words(keyword, stop_words)))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_ten_words(staged: DataFrame, keyword: str = KEYWORD, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent raw tokens of texts containing ``keyword``.

    Ties are broken by word in code-point order (Spark compares UTF-8 bytes, which
    orders like code points).
    """
    counts = keyword_token_counts(staged, keyword, stop_words)
    return top_k(counts, k, F.desc("word_count"), F.asc("word"))


def decoded_posts(lines: DataFrame, *extra) -> DataFrame:
    """Distinct valid post lines with a string text: ``timestamp, text`` (lower-cased) plus ``extra``."""
    variant = F.col("record")
    text = string_field(variant, "$.text")
    rows = valid_lines(lines, "timestamp", "event_name", F.lower(text).alias("text"), *extra)
    return rows.where((F.col("event_name") == "post") & F.col("text").isNotNull())


def keyword_post_words(posts: DataFrame, keyword: str = KEYWORD, stop_words=STOP_WORDS) -> DataFrame:
    """Words of posts having ``keyword`` as a whole word, stop words removed: ``timestamp, word``."""
    tokenised = posts.select("timestamp", words(F.col("text")).alias("words"))
    matching = tokenised.where(F.array_contains("words", keyword))
    exploded = matching.select("timestamp", F.explode("words").alias("word"))
    return exploded.where(~F.col("word").isin(excluded_words(keyword, stop_words)))


def top_meaningful_words(lines: DataFrame, keyword: str = KEYWORD, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent real words of posts that contain ``keyword`` as a word."""
    w = keyword_post_words(decoded_posts(lines), keyword, stop_words)
    counts = w.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return top_k(counts, k, F.desc("word_count"), F.asc("word"))


def top_words_per_day(lines: DataFrame, keyword: str = KEYWORD, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """Per date of the post, the ``k`` most frequent real words of keyword posts."""
    w = keyword_post_words(decoded_posts(lines), keyword, stop_words)
    counts = w.groupBy(F.to_date("timestamp").alias("ts_date"), "word").agg(F.count(F.lit(1)).alias("word_count"))
    ranked = top_k_per_group(counts, ["ts_date"], k, F.desc("word_count"), F.asc("word"))
    return ranked.select("ts_date", "rank", "word", "word_count")


def top_words_by_language(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per declared language (first ``langs`` entry), the ``k`` most frequent words."""
    langs = string_array_field(F.col("record"), "$.langs")
    posts = decoded_posts(lines, F.get(langs, 0).alias("lang"))
    w = posts.where(F.col("lang").isNotNull()).select("lang", F.explode(words(F.col("text"))).alias("word"))
    counts = w.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("word_count"))
    ranked = top_k_per_group(counts, ["lang"], k, F.desc("word_count"), F.asc("word"))
    return ranked.select("lang", "rank", "word", "word_count")


def top_hashtags_per_day(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` hashtags used by the most posts (each tag once per post)."""
    variant = F.col("record")
    rows = valid_lines(lines, "timestamp", "event_name", string_field(variant, "$.text").alias("raw_text"))
    posts = rows.where((F.col("event_name") == "post") & F.col("raw_text").isNotNull())
    tags = posts.select(F.to_date("timestamp").alias("ts_date"), F.explode(hashtags(F.col("raw_text"))).alias("tag"))
    counts = tags.groupBy("ts_date", "tag").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(counts, ["ts_date"], k, F.desc("posts"), F.asc("tag"))
    return ranked.select("ts_date", "rank", "tag", "posts")


def keyword_posts_per_day(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Per date: all post lines, those with ``keyword`` as a whole word, and their share.

    Posts whose text is absent, null or not a string count as posts without the word.
    """
    text = string_field(F.col("record"), "$.text")
    rows = valid_lines(lines, "timestamp", "event_name", F.lower(text).alias("text"))
    posts = rows.where(F.col("event_name") == "post")
    hit = F.coalesce(F.array_contains(words(F.col("text")), keyword), F.lit(False))
    flagged = posts.select(F.to_date("timestamp").alias("ts_date"), hit.cast("int").alias("hit"))
    daily = flagged.groupBy("ts_date").agg(F.count(F.lit(1)).alias("posts"), F.sum("hit").cast("bigint").alias("keyword_posts"))
    return daily.withColumn("share", F.col("keyword_posts") / F.col("posts"))


def approx_top_words(
    staged: DataFrame, keyword: str = KEYWORD, k: int = 10, stop_words=STOP_WORDS, tracked: int = 16384
) -> DataFrame:
    """Estimated top raw tokens from a mergeable frequent-items sketch.

    Each task folds its tokens into a sketch tracking at most ``tracked`` items, and the
    sketches merge; memory is bounded regardless of the vocabulary, and count errors
    stay within a small fraction (about 3.5 / ``tracked``) of the token total.
    """
    texts = staged.where(F.col("record_text").contains(keyword)).select("record_text")
    tokens = texts.select(F.explode(space_tokens(F.col("record_text"))).alias("word"))
    kept = tokens.where(~F.col("word").isin(excluded_words(keyword, stop_words)))
    top = kept.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("word_count_estimate"))


_EXCLUDED_SQL_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in excluded_words())

TOP_TEN_WORDS_SQL = STAGED_EVENTS_CTE + f"""
, tokens AS (
    SELECT unnest(string_split(record_text, ' ')) AS word
    FROM staged WHERE record_text LIKE '%engineering%'
)
SELECT word, count(*) AS word_count FROM tokens
WHERE word NOT IN ({_EXCLUDED_SQL_LIST})
GROUP BY word ORDER BY word_count DESC, word LIMIT 10
"""

_KEYWORD_WORDS_CTE = DECODED_POSTS_CTE + f"""
, keyword_words AS (
    SELECT "timestamp", unnest(words) AS word FROM post_words WHERE list_contains(words, 'engineering')
),
kept_words AS (
    SELECT * FROM keyword_words WHERE word NOT IN ({_EXCLUDED_SQL_LIST})
)
"""

TOP_MEANINGFUL_WORDS_SQL = _KEYWORD_WORDS_CTE + """
SELECT word, count(*) AS word_count FROM kept_words
GROUP BY word ORDER BY word_count DESC, word LIMIT 10
"""

TOP_WORDS_PER_DAY_SQL = _KEYWORD_WORDS_CTE + """
, counts AS (
    SELECT CAST("timestamp" AS DATE) AS ts_date, word, count(*) AS word_count FROM kept_words GROUP BY 1, 2
)
SELECT ts_date, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_date ORDER BY word_count DESC, word) AS rank FROM counts
) WHERE rank <= 10
"""

TOP_WORDS_BY_LANGUAGE_SQL = DECODED_POSTS_CTE + """
, counts AS (
    SELECT lang, word, count(*) AS word_count FROM (
        SELECT lang, unnest(words) AS word FROM post_words WHERE lang IS NOT NULL
    ) GROUP BY 1, 2
)
SELECT lang, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY word_count DESC, word) AS rank FROM counts
) WHERE rank <= 10
"""

TOP_HASHTAGS_PER_DAY_SQL = STAGED_EVENTS_CTE + """
, tags AS (
    SELECT DISTINCT file_name, line_no, CAST("timestamp" AS DATE) AS ts_date,
           unnest(regexp_extract_all(""" + unicode_lower_sql("json_extract_string(record, '$.text')") + """,
                                     '#([\\p{L}\\p{M}\\p{N}]+)', 1)) AS tag
    FROM valid_lines WHERE event_name = 'post' AND json_type(record, '$.text') = 'VARCHAR'
),
counts AS (SELECT ts_date, tag, count(*) AS posts FROM tags GROUP BY 1, 2)
SELECT ts_date, CAST(rank AS INTEGER) AS rank, tag, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_date ORDER BY posts DESC, tag) AS rank FROM counts
) WHERE rank <= 5
"""

KEYWORD_POSTS_PER_DAY_SQL = DECODED_POSTS_CTE + """
, all_posts AS (
    SELECT v."timestamp", COALESCE(list_contains(w.words, 'engineering'), false) AS hit
    FROM valid_lines v
    LEFT JOIN (SELECT file_name, line_no, regexp_extract_all(text, '[\\p{L}\\p{M}\\p{N}]+') AS words FROM decoded_posts) w
      USING (file_name, line_no)
    WHERE v.event_name = 'post'
)
SELECT CAST("timestamp" AS DATE) AS ts_date, count(*) AS posts,
       count(*) FILTER (WHERE hit) AS keyword_posts,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM all_posts GROUP BY 1
"""
