"""Token-id output: documents tokenised and packed into sequences of one length.

Best-fit decreasing: the pieces of a batch are placed from the longest down, each into the
open sequence that it fills best.  A segment tree over the free lengths finds that sequence
in logarithmic time.  Documents longer than a sequence are cut into pieces that together
hold all their tokens.

Batches are packed where they are read, so texts and tokens are never shuffled, and
memory is bounded by one batch.  Only the last sequences of a batch stay partly empty.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
#: Tokens packed at a time by one task: 32 MB of ids.
BATCH_TOKENS = 8_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Cuts text into words, numbers, other signs and white space before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space after which a text is cut, since the split pattern overflows its stack on a million spaces in a row.
_long_gap = re.compile(r"\s{50000}")

PACKED_SCHEMA = """
    doc_ids array<long>, doc_offsets array<int>, cu_seqlens array<int>, n_tokens int,
    input_ids binary, position_ids binary
"""


class BestFit:
    """Open sequences by free length; a binary tree of counts finds the smallest one that is enough."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1

    def add(self, sequence: int, free: int) -> None:
        self._open[free].append(sequence)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free length of at least ``length``."""
        node = length + self._leaves
        while not self._counts[node]:
            while node & 1:  # a right child: what lies further right hangs on an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._count(free, -1)
        return self._open[free].pop(), free


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` in sequences of at most ``capacity``; longest first, ties in given order."""
    tree, sequences = BestFit(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequences[found[0]].append(i)
        tree.add(found[0], found[1] - lengths[i])
    return sequences


def load_encoder(folder: str, ranks_file: str = RANKS_FILE):
    """The byte-pair encoder whose ranks lie in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, ranks_file), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packed", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encode, text: str) -> np.ndarray:
    """The ids of a whole text; only white space longer than ``_long_gap`` is encoded in pieces."""
    cuts = [0, *(gap.end() for gap in _long_gap.finditer(text)), len(text)]
    pieces = [np.array(encode(text[start:end]), dtype="<u4") for start, end in zip(cuts, cuts[1:])]
    return np.concatenate(pieces)


def _pack(documents: list[tuple[int | None, np.ndarray]], length: int) -> pa.RecordBatch:
    pieces = [(key, at, ids[at : at + length]) for key, ids in documents for at in range(0, len(ids), length)]
    rows = []
    for sequence in best_fit_decreasing([len(p[2]) for p in pieces], length):
        own = [pieces[i] for i in sequence]
        bounds = np.cumsum([0, *(len(p[2]) for p in own)], dtype=np.int32)
        ids, positions = np.zeros(length, dtype="<u4"), np.zeros(length, dtype="<u4")
        for (_, _, part), start, end in zip(own, bounds, bounds[1:]):
            ids[start:end] = part
            positions[start:end] = np.arange(end - start)
        rows.append(([p[0] for p in own], [p[1] for p in own], bounds, int(bounds[-1]), ids.tobytes(), positions.tobytes()))
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary()]
    names = ["doc_ids", "doc_offsets", "cu_seqlens", "n_tokens", "input_ids", "position_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_tokens(
    docs: DataFrame,
    tokenizer_folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Packed sequences of ``length`` token ids, each with the segments it holds.

    ``input_ids`` and ``position_ids`` are rows of the id and position matrices as
    little-endian 32-bit numbers; read them with ``numpy.frombuffer(value, "<u4")``.
    Positions start again at 0 in each segment.  ``cu_seqlens`` holds the segments' bounds,
    ``doc_ids`` the document of each segment and ``doc_offsets`` its first token's place in
    that document, so that documents can be put together again.  Ids from ``n_tokens`` on
    are padding (0).  Null and empty texts have no tokens and appear in no sequence; a null
    key stays null.  ``tokenizer_folder`` defaults to the environment's ``TOKENIZER_DIR``
    and must exist on the executors.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(folder).encode_ordinary
        documents, size = [], 0
        for batch in batches:
            for name, words in zip(*batch.columns):
                words = words.as_py()
                if not words:
                    continue
                ids = token_ids(encode, words)
                documents.append((name.as_py(), ids))
                size += len(ids)
                if size >= batch_tokens:
                    yield _pack(documents, length)
                    documents, size = [], 0
        if documents:
            yield _pack(documents, length)

    return docs.select(docs[key].cast("long"), text).mapInArrow(pack, PACKED_SCHEMA)
