"""Grouping texts whose sets of word shingles are nearly equal.

1. Each text is sketched: one-permutation hashing splits the range of a hash
   into bins and keeps the smallest shingle hash of each bin. An empty bin
   borrows from another one, picked by hashing its number until a filled bin
   comes up. Several such sketches are taken, as short texts fill few bins.
2. Bins are banded; texts with an equal band meet in a bucket. Texts with
   equal shingle sets go on as one.
3. In each bucket only a few texts, the hubs, are compared with the others,
   so pairs form stars. Texts already in the hub's group are skipped. Groups
   are merged and more hubs picked until few pairs of separate groups are
   left; these are then compared too, so no pair that met is missed.
4. A pair is linked only if its full shingle sets are similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import small_side, stored

SHINGLE_WORDS = 5
_SKETCHES, _BINS, _ROWS = 6, 24, 6  # 6 sketches of 4 bands of 6 bins
_PAIRS_PER_MEMBER = 200  # once a bucket member has fewer left on average, all are looked at
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_odd = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_WEIGHTS, _SKETCH_SEEDS, _ROW_WEIGHTS = _odd[:SHINGLE_WORDS], _odd[8 : 8 + _SKETCHES, None], _odd[32 : 32 + _ROWS]
_EDGES = np.arange(_BINS, dtype=np.uint64) * np.uint64(2**64 // _BINS)
# For each bin, the bins it borrows from if empty: random ones, then all.
_DONORS = np.concatenate([np.random.default_rng(7).integers(0, _BINS, (_BINS, 40)), np.tile(np.arange(_BINS), (_BINS, 1))], axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words of a UTF-8 text.

    A-Z is lower-cased; words are split at ASCII white space. A text with
    fewer words is one shingle, one without words has none.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total += hashes[k : len(total) + k] * _WORD_WEIGHTS[k]
    return np.unique(_mix(total))


def bands(shingle_set: np.ndarray) -> list[int]:
    """The band keys of a non-empty shingle set, as signed 64-bit numbers."""
    hashed = np.sort(_mix(shingle_set[None, :] * _SKETCH_SEEDS), axis=1)
    keys = []
    for number, row in enumerate(hashed):
        at = np.searchsorted(row, _EDGES)
        filled = np.diff(np.append(at, len(row))) > 0
        bins = row[np.minimum(at, len(row) - 1)]
        if not filled.all():
            donor = _DONORS[np.arange(_BINS), filled[_DONORS].argmax(axis=1)]
            bins = np.where(filled, bins, bins[donor])
        banded = (bins.reshape(-1, _ROWS) * _ROW_WEIGHTS).sum(axis=1, dtype=np.uint64)
        keys.append(_mix(banded + _mix(np.arange(len(banded), dtype=np.uint64) + np.uint64(100 * number + 1))))
    return np.concatenate(keys).view(np.int64).tolist()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py() or b"") for text in batch.column("_text")]
        columns = [batch.column("id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64())]
        columns.append(pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()))
        columns.append(pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_shingles", "node", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py() or b"").view(np.int64) for text in batch.column("_text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def group_near_duplicates(docs: DataFrame, key: str, text: str, min_percent: int = 85) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Returns ``id`` (the key), ``text_key`` (a hash of the text), ``n_shingles``,
    ``group``, the smallest key among the documents reachable over links, and
    ``root``, which tells groups apart even if keys are null or used twice.
    Texts are linked if their sets share at least ``min_percent`` of all their
    shingles. A null, empty or blank text has no shingles and is a group of
    its own, with a null ``root``. Repeated rows are in one group; null keys
    count as the largest.
    """
    id_type = docs.schema[key].dataType.simpleString()
    sketched = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).cast("binary").alias("_text")).mapInArrow(
        _sketch, f"id {id_type}, text_key long, n_shingles long, node binary, bands array<long>"
    )
    sketched = stored(sketched, "sketches")
    # Texts with equal sets have equal bands, so any copy can stand for them.
    nodes = sketched.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_key")).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    links = _links(docs, key, text, stored(nodes, "shingle-sets"), min_percent)
    roots = stored(connected_components(links), "groups")
    smallest = nodes.join(roots, "node").groupBy("root").agg(F.min(F.struct("first.none", "first.id")).alias("least"))
    grouped = roots.join(smallest, "root").select("node", "root", F.col("least.id").alias("linked"))
    named = stored(nodes.join(grouped, "node", "left").select("node", F.coalesce("linked", "first.id").alias("group"), F.coalesce("root", "node").alias("root")), "group-names")
    rows = sketched.drop("bands")
    return rows.join(named, "node", "left").select("id", "text_key", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("group")).alias("group"), "root")


def drop_near_duplicates(docs: DataFrame, key: str, text: str, min_percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest key.

    Texts without any word have no near-duplicates and stay; only exact
    repetitions of such a row go.
    """
    grouped = group_near_duplicates(docs, key, text, min_percent)
    rows = stored(grouped.groupBy("root", "id", "text_key").agg(F.count(F.lit(1)).alias("copies")), "group-members")
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_key")).alias("first")
    firsts = rows.where("root is not null").groupBy("root").agg(least)
    stays = F.expr("root is null or (id <=> first.id and text_key = first.text_key)")
    judged = rows.join(firsts, "root", "left").select("id", "text_key", "copies", stays.alias("stays"))
    # Most rows stay and are unique, so only the others are looked up.
    others = judged.where("copies > 1 or not stays").select(F.col("id").alias("_other_id"), F.col("text_key").alias("_other_text"), F.col("stays").alias("_stays"))
    others = small_side(stored(others, "other-rows"))
    keyed = docs.withColumn("_text_key", F.xxhash64(text))
    match = F.col(key).eqNullSafe(F.col("_other_id")) & (F.col("_text_key") == F.col("_other_text"))
    repeated = keyed.join(others.where("_stays"), match, "left_semi").dropDuplicates([key, "_text_key"])
    return keyed.join(others, match, "left_anti").unionByName(repeated).drop("_text_key")


def _links(docs: DataFrame, key: str, text: str, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Confirmed links between shingle sets: columns ``a`` and ``b``."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    meetings = stored(entries.join(crowded, "bucket"), "buckets")
    meeting = stored(meetings.select("node").distinct().join(nodes, "node").select("node", "first.id", "first.text_key"), "meeting")
    sets = stored(_shingle_sets(docs, key, text, meeting), "full-sets")
    sizes = _shared_sizes(sets, min_percent).join(nodes.select("node", "bands"), "node")
    members = stored(meetings.join(sizes, "node"), "members")

    links = tested = None
    hubs = 1
    while True:
        grouped = members.withColumn("root", F.col("node"))
        if links is not None:
            roots = stored(connected_components(links), "groups")
            grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        grouped = stored(grouped, "grouped-buckets")
        per_group = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).cast("double").alias("c"))
        per_bucket = per_group.groupBy("bucket").agg(F.sum("c").alias("m"), F.sum(F.col("c") * F.col("c")).alias("cc"), F.max("c").alias("largest"))
        members_left, pairs_left = per_bucket.where("m > largest").agg(F.sum("m"), F.sum((F.col("m") * F.col("m") - F.col("cc")) / 2)).first()
        if not pairs_left:
            break
        last = hubs > 1 and pairs_left <= _PAIRS_PER_MEMBER * members_left or hubs > members_left
        pairs = _candidates(grouped, None if last else hubs, min_percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(_confirmed(pairs, sets, min_percent), "confirmed")
        links = found if links is None else links.union(found)
        tested = pairs if tested is None else tested.union(pairs)
        if last:
            break
        hubs *= 16
    return links if links is not None else members.select(F.col("node").alias("a"), F.col("node").alias("b"))


def _shingle_sets(docs: DataFrame, key: str, text: str, meeting: DataFrame) -> DataFrame:
    """The full shingle sets of the texts that meet another one in a bucket."""
    wanted = small_side(meeting)
    texts = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_text_key"), F.col(text).cast("binary").alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_text_key") == F.col("text_key"))
    sets = texts.join(wanted, same).select("node", "_text").mapInArrow(_full_sets, "node binary, shingles array<long>")
    return sets.dropDuplicates(["node"])


def _shared_sizes(sets: DataFrame, min_percent: int) -> DataFrame:
    """``n``, the size of each set, and ``shared``, how many of its shingles other sets have.

    Sets that share too few shingles to be similar to any other are left out.
    This settles most members of large groups of copies that are edited too
    much, without comparing them.
    """
    owner = F.xxhash64("node")
    alone = sets.select(owner.alias("owner"), F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("c"), F.min("owner").alias("owner"))
    alone = alone.where("c = 1").groupBy("owner").agg(F.count(F.lit(1)).alias("alone"))
    sizes = sets.select("node", owner.alias("owner"), F.size("shingles").alias("n")).join(alone, "owner", "left")
    sizes = sizes.select("node", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("shared"))
    return sizes.where(100 * F.col("shared") >= min_percent * F.col("n"))


def _may_be_similar(min_percent: int) -> Column:
    """Whether two sets could pass if all that both share with others were common to them."""
    common = F.least("shared", "hub_shared")
    return 100 * common >= min_percent * (F.col("n") + F.col("hub_n") - common)


def _candidates(grouped: DataFrame, hubs: int | None, min_percent: int) -> DataFrame:
    """Pairs of bucket members from different groups, one of each pair being a hub.

    Each bucket has up to ``hubs`` hubs; None makes every member one.
    """
    hub_rows = grouped
    if hubs:
        slot = F.pmod(F.xxhash64("node"), F.lit(hubs))
        # An original shares more with others than its edited copies do.
        odd_share = ((F.col("n") - F.col("shared")) / F.col("n")).alias("odd_share")
        best = F.min(F.struct(odd_share, "node", "root", "n", "shared", "bands")).alias("hub")
        hub_rows = grouped.groupBy("bucket", slot.alias("slot")).agg(best).select("bucket", "hub.*")
    hub_rows = hub_rows.select("bucket", F.col("node").alias("hub"), F.col("root").alias("hub_root"), F.col("n").alias("hub_n"), F.col("shared").alias("hub_shared"), F.col("bands").alias("hub_bands"))
    fits = (F.col("root") != F.col("hub_root")) & _may_be_similar(min_percent)
    if not hubs:
        # A pair that meets in several buckets is taken in one of them.
        fits &= (F.col("node") < F.col("hub")) & (F.array_min(F.array_intersect("bands", "hub_bands")) == F.col("bucket"))
    pairs = grouped.join(hub_rows, "bucket").where(fits)
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``min_percent`` of their union."""
    a, b = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("common") >= min_percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")
