"""Finding and removing benchmark text in a training corpus.

Every run of ``window`` words of a benchmark item is a window; an item with
fewer words is one window. A document word inside any occurrence of a window
is a hit. The hashes of all windows go to every executor as one sorted array,
documents are scanned once without a shuffle, and each hash match is verified
word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

# Lower-cases A-Z and blanks every other ASCII character that is no digit or
# letter. Bytes of other characters stay, so splitting UTF-8 text at blanks
# gives its words, and byte positions do not move.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)

_HITS = "array<struct<start:int,end:int>>"


class Windows:
    """The windows of a set of benchmark items, ready for scanning.

    The words of all items lie in one array as numbers. A window is a hash and
    a place in that array, so it takes 12 bytes.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, parts, starts, at = [], [], [], 0
        found = defaultdict(list)
        for item_id, text in items:
            words = text.translate(_WORDS).split()
            if not words:
                continue
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint32)
            length = min(window, len(numbers))
            found[length].append((self._hashes(numbers.astype(np.uint64), length), np.arange(at, at + len(numbers) - length + 1, dtype=np.uint32)))
            self.ids.append(item_id)
            parts.append(numbers)
            starts.append(at)
            at += len(numbers)
        self.words, self.starts = np.concatenate([np.zeros(0, np.uint32), *parts]), np.array(starts, np.int64)
        self.by_length = {}
        for length in list(found):
            hashes, places = map(np.concatenate, zip(*found.pop(length)))
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], places[order]

    @staticmethod
    def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """A hash of each run of ``length`` word numbers."""
        total = np.zeros(len(ids) - length + 1, np.uint64)
        for k in range(length):
            total = total * _BASE + ids[k : len(ids) - length + 1 + k]
        return total ^ (total >> np.uint64(29))

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set]:
        """The number of words, a mask of the hit ones, and the ids of the items that occur."""
        words = text.translate(_WORDS).split()
        known = self.vocabulary.get
        ids = np.fromiter((known(w, 0) for w in words), np.uint64, len(words))
        edges, occurring = np.zeros(len(ids) + 1, np.int64), set()
        strange = np.concatenate(([0], np.cumsum(ids == 0)))
        for length, (hashes, places) in self.by_length.items():
            if len(ids) < length:
                continue
            # Only runs of words that all occur in the benchmark can match.
            starts = np.flatnonzero(strange[length:] == strange[:-length])
            if not len(starts):
                continue
            values = self._hashes(ids, length)[starts]
            first, end = np.searchsorted(hashes, values), np.searchsorted(hashes, values, side="right")
            met = end > first
            for start, a, b in zip(starts[met].tolist(), first[met].tolist(), end[met].tolist()):
                for place in places[a:b].tolist():
                    if np.array_equal(self.words[place : place + length], ids[start : start + length]):
                        edges[start] += 1
                        edges[start + length] -= 1
                        item_id = self.ids[np.searchsorted(self.starts, place, side="right") - 1]
                        if item_id is not None:
                            occurring.add(item_id)
        return len(ids), np.cumsum(edges[:-1]) > 0, occurring


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    """The runs of hit words as word positions, end exclusive."""
    bounds = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    return [{"start": a, "end": b} for a, b in zip(bounds[::2], bounds[1::2])]


def _scanner(windows: Broadcast) -> Callable:
    """A function adding to each document's findings what these windows hit."""

    @F.arrow_udf(f"struct<n_words:long,hits:{_HITS},item_ids:array<string>>")
    def scan(texts: pa.Array, hits: pa.Array, item_ids: pa.Array) -> pa.Array:
        rows = []
        for text, before, items in zip(texts, hits.to_pylist(), item_ids.to_pylist()):
            n_words, hit, found = windows.value.scan(text.as_py() or b"")
            for run in before or ():
                hit[run["start"] : run["end"]] = True
            rows.append({"n_words": n_words, "hits": _runs(hit), "item_ids": sorted(found.union(items or ()))})
        run = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", run), ("item_ids", pa.list_(pa.string()))]))

    # Keeps the optimizer from running the scan again inside a later filter.
    return scan.asNondeterministic()


def find_benchmark_text(
    docs: DataFrame,
    text: str,
    benchmark: DataFrame,
    item_id: str,
    item_text: str,
    window: int = 13,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``item_ids`` to each document.

    ``hits`` lists runs of hit words (positions from 0, end exclusive) and
    ``item_ids`` the sorted ids, as text, of the items that occur. Columns of
    these names are replaced. Null and empty texts have no words and no hits;
    items without words or without an id are found but, if they have no id,
    not listed.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text. One
    block is the usual case. With more, the documents are stored after each
    pass, so memory stays bounded however large the benchmark is.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.drop("n_words", "hits", "item_ids")
    columns = docs.columns
    docs = docs.withColumn("_found", F.lit(None).cast(f"struct<n_words:long,hits:{_HITS},item_ids:array<string>>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        scan = _scanner(spark.sparkContext.broadcast(Windows([(r["id"], bytes(r["text"])) for r in rows], window)))
        if block:
            docs = stored(docs, "benchmark-pass")
        docs = docs.withColumn("_found", scan(F.col(text).cast("binary"), F.col("_found.hits"), F.col("_found.item_ids")))
    return docs.select(*columns, "_found.*")


def with_hit_counts(found: DataFrame, min_percent: int = 5) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: hits make up ``min_percent`` of the words or more."""
    found = found.withColumn("n_hit", F.aggregate("hits", F.lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


def without_hits(text: str) -> Column:
    """The text without its hit words and what stands between them; needs the column ``hits``."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        kept = []
        for text, runs in zip(texts.to_pylist(), hits.to_pylist()):
            if runs:
                places = [m.span() for m in _WORD.finditer(text.translate(_WORDS))]
                for run in reversed(runs):
                    text = text[: places[run["start"]][0]] + text[places[run["end"] - 1][1] :]
            kept.append(None if text is None else text.decode())
        return pa.array(kept, pa.string())

    return cut(F.col(text).cast("binary"), F.col("hits"))
