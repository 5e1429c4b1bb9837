"""Decoded repository commits to raw events, as the collector does, on tables.

A message is one ``seq``; delivered twice it appears as identical rows.  Commit
messages with a non-empty block list yield one event per ``create`` operation; the
operation's record is the block whose ``cid`` equals the operation's ``cid`` within
the same message.  The lookup is an in-row array search (``filter`` over the
message's blocks), so it needs no join.  Each message is reduced to its narrow output
rows in place (events, operation groups, missing-block flags) and repeated
deliveries are collapsed afterwards on those rows: the shuffle never carries block
contents or raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.functions.kinds import collection, event_kind
from socialpulse.functions.times import floor_minute
from socialpulse.schemas import BINARY_PLACEHOLDER

def valid_commits(commits: DataFrame) -> DataFrame:
    """Messages that are commits and carry a non-empty block list."""
    return commits.where((F.col("kind") == "commit") & (F.size("blocks") > 0))


def explode_ops(messages: DataFrame) -> DataFrame:
    """One row per operation of each message: ``seq, op_index, op`` plus message columns."""
    return messages.select(
        "seq", "kind", "received_at", "repo", "blocks", F.posexplode("ops").alias("op_index", "op")
    )


def _commit_ops(commits: DataFrame) -> DataFrame:
    """Operations of commit messages (any block list)."""
    return explode_ops(commits.where(F.col("kind") == "commit"))


def keep_actions(ops: DataFrame, actions=("create",)) -> DataFrame:
    """Operations whose action is one of ``actions``."""
    return ops.where(F.col("op.action").isin(list(actions)))


def resolve_record(ops: DataFrame) -> DataFrame:
    """Adds ``record``: the block of the operation's own message whose cid matches, else null."""
    return ops.withColumn("record", F.get(F.filter("blocks", lambda b: b["cid"] == F.col("op.cid")), 0))


def sample_commits(commits: DataFrame, ratio: float = 0.25, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of whole messages, rows unchanged.

    A message is kept when the first 8 hex digits of ``md5('<seed>:<seq>')``, read
    as an unsigned integer, are below ``ratio * 2^32``.  The decision depends only on
    ``seq``, so every row of a message (and every re-delivery) stays or goes together.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("seq").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("decimal(20,0)")
    return commits.where(bucket < F.lit(int(ratio * 2**32)))


def commits_to_events(commits: DataFrame, actions=("create",)) -> DataFrame:
    """One event per kept operation of a valid commit message.

    Columns: ``seq, op_index, timestamp, action, path, cid, repo, record_found,
    record_text, record_langs, record_uri, record_thumb``; ``record_thumb`` is the
    placeholder text when the block carries bytes.
    """
    ops = resolve_record(keep_actions(explode_ops(valid_commits(commits)), actions))
    record = F.col("record")
    events = ops.select(
        "seq",
        F.col("op_index").cast("int").alias("op_index"),
        F.col("received_at").alias("timestamp"),
        F.col("op.action").alias("action"),
        F.col("op.path").alias("path"),
        F.col("op.cid").alias("cid"),
        "repo",
        record.isNotNull().alias("record_found"),
        record["text"].alias("record_text"),
        record["langs"].alias("record_langs"),
        record["uri"].alias("record_uri"),
        F.when(record["thumb"].isNotNull(), F.lit(BINARY_PLACEHOLDER)).alias("record_thumb"),
    )
    # Repeated deliveries of a message give identical event rows.
    return events.distinct()


def mask_binary(df: DataFrame, placeholder: str = BINARY_PLACEHOLDER) -> DataFrame:
    """Replace every bytes value, at any depth, with ``placeholder`` (nulls stay null).

    Walks the schema and rebuilds structs, arrays and maps with ``transform`` and
    ``transform_values``; columns without bytes are passed through untouched.
    """

    def has_binary(dtype) -> bool:
        if isinstance(dtype, T.BinaryType):
            return True
        if isinstance(dtype, T.StructType):
            return any(has_binary(f.dataType) for f in dtype.fields)
        if isinstance(dtype, T.ArrayType):
            return has_binary(dtype.elementType)
        if isinstance(dtype, T.MapType):
            return has_binary(dtype.keyType) or has_binary(dtype.valueType)
        return False

    def rewrite(col: Column, dtype) -> Column:
        if not has_binary(dtype):
            return col
        if isinstance(dtype, T.BinaryType):
            return F.when(col.isNotNull(), F.lit(placeholder))
        if isinstance(dtype, T.StructType):
            fields = [rewrite(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
            return F.when(col.isNotNull(), F.struct(*fields))
        if isinstance(dtype, T.ArrayType):
            return F.transform(col, lambda x: rewrite(x, dtype.elementType))
        if isinstance(dtype, T.MapType):
            keyed = F.transform_keys(col, lambda k, v: rewrite(k, dtype.keyType))
            return F.transform_values(keyed, lambda k, v: rewrite(v, dtype.valueType))
        return col

    return df.select(*[rewrite(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def like_rows(events: DataFrame) -> DataFrame:
    """Events whose kind (fourth '.'-field of the path, cut at '/') is exactly ``like``."""
    return events.where(event_kind(F.col("path")) == "like")


def commit_likes_per_minute(commits: DataFrame) -> DataFrame:
    """Likes per minute of receive time, straight from decoded commits."""
    likes = like_rows(commits_to_events(commits))
    return likes.groupBy(floor_minute(F.col("timestamp")).alias("ts_minute")).agg(F.count(F.lit(1)).alias("likes"))


def sampled_commit_likes_per_minute(commits: DataFrame, ratio: float = 0.25, seed: int = 42) -> DataFrame:
    """Likes per minute over a message sample, not rescaled."""
    return commit_likes_per_minute(sample_commits(commits, ratio, seed))


def commit_operation_mix(commits: DataFrame) -> DataFrame:
    """Messages and operations per message kind, operation action and event kind.

    Non-commit messages form groups with null action and kind and zero operations.
    Operations are identified by ``(seq, op_index)``, so repeated deliveries count once.
    """
    ops = (
        _commit_ops(commits)
        .select(
            "kind",
            F.col("op.action").alias("action"),
            event_kind(F.col("op.path")).alias("event_name"),
            "seq",
            "op_index",
        )
        .distinct()
        .withColumn("op", F.lit(1))
    )
    others = commits.where((F.col("kind") != "commit") | F.col("kind").isNull()).select(
        "kind",
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("event_name"),
        "seq",
        F.lit(-1).alias("op_index"),
        F.lit(0).alias("op"),
    )
    rows = ops.unionByName(others)
    return rows.groupBy("kind", "action", "event_name").agg(
        F.sum("op").cast("bigint").alias("ops"), F.count_distinct("seq").alias("messages")
    )


def current_repo_records(commits: DataFrame) -> DataFrame:
    """What each repository holds after all its commits: one row per ``repo, path`` whose last operation is no delete.

    The last operation is that of the greatest ``seq``, then of the last place in its
    message, so the order in which messages are read does not matter.  ``cid``,
    ``changed_seq`` and ``changed_at`` are the operation's, ``record_found`` and
    ``record_text`` come from the block of its message with the same ``cid``.
    """
    ops = keep_actions(_commit_ops(commits), ("create", "update", "delete")).where("op.path IS NOT NULL")
    record = F.col("record")
    state = F.struct(
        F.col("op.action").alias("action"),
        F.col("op.cid").alias("cid"),
        F.col("seq").alias("changed_seq"),
        F.col("received_at").cast("timestamp_ntz").alias("changed_at"),
        record.isNotNull().alias("record_found"),
        record["text"].alias("record_text"),
    )
    last = resolve_record(ops).groupBy("repo", F.col("op.path").alias("path")).agg(F.max_by(state, F.struct("seq", "op_index")).alias("last"))
    return last.where("last.action <> 'delete'").select("repo", "path", "last.*").drop("action")


def missing_block_report(commits: DataFrame) -> DataFrame:
    """Per collection: created or updated operations, and those without a block."""
    ops = _commit_ops(commits).where(F.col("op.action").isin("create", "update"))
    found = F.exists(F.coalesce(F.col("blocks"), F.array()), lambda b: b["cid"] == F.col("op.cid"))
    missing = F.col("op.cid").isNull() | ~F.coalesce(found, F.lit(False))
    flagged = ops.select(
        "seq", "op_index", collection(F.col("op.path")).alias("collection"), missing.alias("missing")
    ).distinct()
    return flagged.groupBy("collection").agg(
        F.count(F.lit(1)).alias("ops"), F.count(F.when(F.col("missing"), F.lit(1))).alias("ops_without_block")
    )


COMMITS_TO_EVENTS_SQL = """
WITH messages AS (SELECT DISTINCT ON (seq) * FROM repo_commits ORDER BY seq),
ops AS (
    SELECT seq, received_at, repo, blocks, unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_index
    FROM messages WHERE kind = 'commit' AND len(blocks) > 0
),
matched AS (
    SELECT *, list_filter(blocks, lambda b: b.cid = op.cid)[1] AS block FROM ops WHERE op.action = 'create'
)
SELECT seq, CAST(op_index AS INTEGER) AS op_index, received_at AS "timestamp", op.action AS action, op.path AS path,
       op.cid AS cid, repo, block IS NOT NULL AS record_found, block.text AS record_text, block.langs AS record_langs,
       block.uri AS record_uri, CASE WHEN block.thumb IS NOT NULL THEN '<binary>' END AS record_thumb
FROM matched
"""

CURRENT_REPO_RECORDS_SQL = """
WITH ops AS (
    SELECT seq, received_at, repo, blocks, unnest(ops) AS op, generate_subscripts(ops, 1) AS op_index
    FROM (SELECT DISTINCT ON (seq) * FROM repo_commits ORDER BY seq) WHERE kind = 'commit'
),
last_ops AS (
    SELECT DISTINCT ON (repo, op.path) *, list_filter(blocks, lambda b: b.cid = op.cid)[1] AS block FROM ops
    WHERE op.path IS NOT NULL AND op.action IN ('create', 'update', 'delete')
    ORDER BY repo, op.path, seq DESC, op_index DESC
)
SELECT repo, op.path AS path, op.cid AS cid, seq AS changed_seq, received_at AS changed_at,
       block IS NOT NULL AS record_found, block.text AS record_text
FROM last_ops WHERE op.action <> 'delete'
"""

SAMPLE_COMMITS_SQL = """
SELECT * FROM repo_commits
WHERE CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.25 * 4294967296
"""

_COMMIT_LIKES = """
SELECT date_trunc('minute', "timestamp") AS ts_minute, count(*) AS likes
FROM events WHERE split_part(split_part(path, '.', 4), '/', 1) = 'like' GROUP BY 1
"""

COMMIT_LIKES_PER_MINUTE_SQL = COMMITS_TO_EVENTS_SQL.replace("WITH messages AS", "WITH events AS (WITH messages AS", 1).rstrip() + "\n)" + _COMMIT_LIKES

SAMPLED_COMMIT_LIKES_PER_MINUTE_SQL = COMMIT_LIKES_PER_MINUTE_SQL.replace(
    "SELECT DISTINCT ON (seq) * FROM repo_commits ORDER BY seq",
    "SELECT DISTINCT ON (seq) * FROM repo_commits WHERE CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.25 * 4294967296 ORDER BY seq",
)

COMMIT_OPERATION_MIX_SQL = """
WITH messages AS (SELECT DISTINCT ON (seq) * FROM repo_commits ORDER BY seq),
rows AS (
    SELECT kind, op.action AS action, split_part(split_part(op.path, '.', 4), '/', 1) AS event_name, seq, 1 AS op
    FROM (SELECT kind, seq, unnest(ops) AS op FROM messages WHERE kind = 'commit')
    UNION ALL
    SELECT kind, NULL, NULL, seq, 0 FROM messages WHERE kind IS DISTINCT FROM 'commit'
)
SELECT kind, action, event_name, sum(op) AS ops, count(DISTINCT seq) AS messages FROM rows GROUP BY 1, 2, 3
"""

MISSING_BLOCK_REPORT_SQL = """
WITH messages AS (SELECT DISTINCT ON (seq) * FROM repo_commits ORDER BY seq),
ops AS (SELECT blocks, unnest(ops) AS op FROM messages WHERE kind = 'commit')
SELECT split_part(op.path, '/', 1) AS collection, count(*) AS ops,
       count(*) FILTER (WHERE op.cid IS NULL OR NOT COALESCE(list_bool_or(list_transform(blocks, lambda b: b.cid = op.cid)), false)) AS ops_without_block
FROM ops WHERE op.action IN ('create', 'update') GROUP BY 1
"""
