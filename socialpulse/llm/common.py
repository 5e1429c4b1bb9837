"""Column expressions and samples that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.

    ``lower`` would also change other scripts, so it serves texts without them, where
    it is several times faster than ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_key(key: str, text: str) -> Column:
    """A hash of a row's key and text, never null: rows without a key, or that share one, can differ in text."""
    return F.xxhash64(key, text)


def crc_remainder(key: str, divisor: int) -> Column:
    """crc32 of the decimal text of ``key`` modulo ``divisor``: a fixed split into folds (null key: null)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def sample_about(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All ``rows`` when there are at most ``most``, else about that many.

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones.
    """
    share = most / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) < int(share * 1_000_000))
