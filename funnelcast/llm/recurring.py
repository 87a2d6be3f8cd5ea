"""Find hashed features that recur across all documents, without a row per feature.

Documents are dealt out to blocks of some megabytes.  Each block sends its
distinct hashes, packed into one array per bucket of the hash space; a bucket
combines what the blocks say about equal hashes, and answers each block only
about those that matter to it.  However often a feature occurs, a block
mentions it once, so a very common one doesn't burden its bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text to a block, about.
BLOCK = 8 << 20
SENT = "bucket int, block int, keys binary, values binary"


def in_blocks(docs: DataFrame, doc_id: str, text: str, **more: str) -> tuple[DataFrame, int]:
    """``block``, ``doc_id`` and ``text`` of every document, and the number of bits that number the buckets.

    ``more`` names further columns to keep and how to call them.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = total // BLOCK + 1
    block = F.pmod(F.xxhash64(docs[doc_id], F.length(docs[text])), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), *(docs[c].alias(name) for name, c in more.items())), max(1, int(blocks - 1).bit_length())


def run_starts(ranked: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)


def short_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits by which features are told apart at first: those of the bucket and 32 more."""
    return hashes >> np.uint64(32 - bits)


def packed(block: int, hashes: np.ndarray, values: np.ndarray, bits: int, short: bool) -> pa.Table:
    """Rows to send for ascending ``hashes``, one per bucket; ``short`` sends 32 bits of each besides the bucket's."""
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(hashes))
    keys = short_keys(hashes, bits).astype(np.uint32) if short else hashes
    pieces = [(keys[a:b].tobytes(), values[a:b].tobytes()) for a, b in zip(cuts, ends, strict=False)]
    columns = {"bucket": pa.array(bucket[cuts], pa.int32()), "block": pa.array([block] * len(pieces), pa.int32())}
    return pa.table(columns | {"keys": pa.array([k for k, _ in pieces], pa.binary()), "values": pa.array([v for _, v in pieces], pa.binary())})


def combined(sent: DataFrame, kinds: tuple[type, type], fold: np.ufunc, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Fold the values of equal keys over all blocks, and answer each block.

    ``kinds`` are the types of keys and values; sums stop at the largest value
    of their type.  ``matters`` gets the folded values and the block's own, and
    says which to answer.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, kinds[0]) for x in table["keys"].to_pylist()]
        key, own = np.concatenate(keys), np.concatenate([np.frombuffer(x, kinds[1]) for x in table["values"].to_pylist()])
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        first = run_starts(ranked)
        folded = np.empty_like(own)
        total = np.minimum(fold.reduceat(own[order], first), np.iinfo(kinds[1]).max)
        folded[order] = np.repeat(total, np.diff(np.append(first, len(key))))
        answer = matters(folded, own)
        ends = np.cumsum([len(k) for k in keys])
        chosen = [(slice(b - len(k), b), answer[b - len(k) : b]) for k, b in zip(keys, ends, strict=True)]
        table = table.select(["bucket", "block"])
        table = table.append_column("keys", pa.array([key[s][a].tobytes() for s, a in chosen], pa.binary()))
        table = table.append_column("values", pa.array([folded[s][a].tobytes() for s, a in chosen], pa.binary()))
        return table.filter(pa.array([bool(a.any()) for _, a in chosen]))

    return sent.groupBy("bucket").applyInArrow(run, SENT)


def answers(table: pa.Table, kinds: tuple[type, type], short: bool) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers as ascending keys and their values."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, kinds[1])
    rows = sorted(zip(table["bucket"].to_pylist(), table["keys"].to_pylist(), table["values"].to_pylist(), strict=True))
    keys = [np.frombuffer(k, kinds[0]).astype(np.uint64) | np.uint64((b << 32) if short else 0) for b, k, _ in rows]
    return np.concatenate(keys), np.concatenate([np.frombuffer(v, kinds[1]) for _, _, v in rows])


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
    """The value of each key, or ``default``."""
    if not len(known):
        return np.full(len(keys), default, dtype=values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], values.dtype.type(default))
