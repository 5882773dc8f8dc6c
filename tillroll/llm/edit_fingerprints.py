"""Fingerprints that stay alike when a text is edited a little.

A text is read by a random walk shared by all texts: each character is held
for a random number of steps that depends on the character and the time. After
an edit, two walks soon fall into step again, so the number of times at which
they hold different characters grows with the edit distance. A fingerprint
records what is held at sampled times, one hexadecimal digit for each.

Times are sampled so that texts of similar length mostly share them: sample
``i`` takes the time with the smallest of a sequence of random numbers among
all times of the walk.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import small_side, stored

DIGITS = 64
_PERIOD = 1024  # the random holding times repeat after so many steps
_CLASSES = 256
_TOGETHER = 4 << 20  # characters of texts walked side by side
_PAIRS_PER_MEMBER = 200  # once a band member has fewer left on average, all are looked at
_rng = np.random.default_rng(11)
# Steps for which a character of a class is held from a time on: 1, 2, ...
# with chances 1/2, 1/4, ...
_HOLD = _rng.geometric(0.5, (_CLASSES, _PERIOD)).astype(np.int64).ravel()
_DIGIT_SEEDS = _rng.integers(1, 2**32, DIGITS, dtype=np.uint32) | np.uint32(1)


def _record_times() -> np.ndarray:
    """For each sample, the times at which its random numbers reach a new low."""
    times = np.zeros((DIGITS, 48), np.int64)
    low = _rng.random(DIGITS)
    for k in range(1, times.shape[1]):
        times[:, k] = np.minimum(times[:, k - 1] + np.ceil(np.log(1 - _rng.random(DIGITS)) / np.log1p(-low)), 2**50)
        low *= _rng.random(DIGITS)
    return times


_RECORDS = _record_times()


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; an empty text has dots for digits."""
    found = ["." * DIGITS] * len(texts)
    group, size = [], 0
    # Texts of similar length are walked together, a bounded amount at a time.
    for i in sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i])):
        group.append(i)
        size += len(texts[i])
        if size >= _TOGETHER:
            _walk(texts, group, found)
            group, size = [], 0
    _walk(texts, group, found)
    return found


def _walk(texts: list[str], group: list[int], found: list[str]) -> None:
    """Put the fingerprints of the texts in ``group``, longest first, into ``found``."""
    if not group:
        return
    now, held = np.zeros(len(group), np.int64), np.zeros((len(group), DIGITS), np.uint32)
    # Only a text that is alone in its group is longer than one part.
    for at in range(0, len(texts[group[0]]), _TOGETHER):
        _walk_parts([texts[i][at : at + _TOGETHER] for i in group], now, held)
    digits = (held * np.uint32(0x85EBCA6B) ^ (held >> np.uint32(3))) * _DIGIT_SEEDS >> np.uint32(28)
    for i, row in zip(group, digits.tolist()):
        found[i] = "".join(map("%x".__mod__, row))


def _walk_parts(parts: list[str], now: np.ndarray, held: np.ndarray) -> None:
    """Go on from the times ``now``, noting the characters ``held`` at the latest sampled times."""
    flat = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(p) for p in parts], np.int64)
    starts, begun = np.cumsum(sizes) - sizes, now.copy()
    rows = ((flat * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.int32) * _PERIOD
    times = np.empty(len(flat), np.int64)
    # All texts take a step at once; those still running are always the first.
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for step, m in enumerate(running.tolist()):
        places = starts[:m] + step
        clock = now[:m]
        times[places] = clock
        clock += _HOLD[rows[places] + (clock & (_PERIOD - 1))]
    for i, (start, size) in enumerate(zip(starts, sizes)):
        sampled = _RECORDS[np.arange(DIGITS), (_RECORDS < now[i]).sum(axis=1) - 1]
        new = sampled >= begun[i]
        held[i, new] = flat[start + np.searchsorted(times[start : start + size], sampled[new], side="right") - 1]


def likeness(a: str, b: str) -> float:
    """The share of equal digits of two fingerprints."""
    return sum(map(str.__eq__, a, b)) / DIGITS


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    @F.arrow_udf("string")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts.to_pylist()), pa.string())

    return marks(F.coalesce(text, F.lit("")))


def earliest_twins(prints: DataFrame, key: str, fingerprint: str, least: float = 0.8) -> DataFrame:
    """``id`` and ``twin``: the smallest key in the class of a text, if smaller.

    Fingerprints are linked if ``least`` of all digits agree; a class is all
    that is reachable over links. Null keys have and are no twins.
    """
    named = prints.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.xxhash64(fingerprint).alias("node"), F.col(fingerprint).alias("mark"))
    marks = stored(named.groupBy("node").agg(F.first("mark").alias("mark"), F.min("id").alias("first"), F.count(F.lit(1)).alias("texts")), "marks")
    roots = stored(connected_components(_links(marks, DIGITS - math.ceil(least * DIGITS))), "classes")
    linked = marks.join(roots, "node").select("node", "root", "first")
    alone = marks.where("texts > 1").join(roots, "node", "left_anti").select("node", F.col("first").alias("twin"))
    twins = linked.join(linked.groupBy("root").agg(F.min("first").alias("twin")), "root").select("node", "twin").union(alone)
    # Most texts have no twin, so the classes are few.
    return named.join(small_side(stored(twins, "twins")), "node").where("twin < id").groupBy("id").agg(F.min("twin").alias("twin"))


def _links(marks: DataFrame, most: int) -> DataFrame:
    """Pairs ``a`` and ``b`` that link all fingerprints with at most ``most`` different digits.

    In each band a few fingerprints, the hubs, are compared with the others.
    Then more hubs are picked, until few pairs of separate classes are left.
    Now one fingerprint of each class is compared with those of other classes,
    which joins most classes that belong together, and then all pairs that are
    left.
    """
    names = [f"w{at}" for at in range(1, DIGITS, 16)]
    words = [F.conv(F.substring("mark", int(w[1:]), 16), 16, -10).cast("long").alias(w) for w in names]
    entries = marks.where(~F.startswith("mark", F.lit("."))).select("node", *words, F.explode(_band_keys("mark", most)).alias("band"))
    crowded = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("band")
    shared = entries.join(small_side(stored(crowded, "crowded-bands")), "band").groupBy("node")
    members = stored(shared.agg(*[F.first(w).alias(w) for w in names], F.collect_list("band").alias("bands")), "band-members")

    links, hubs, step = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0), 1, "hubs"
    while True:
        roots = connected_components(links)
        known = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        grouped = stored(known.select("node", "root", *names, F.explode("bands").alias("band")), "grouped-bands")
        per_class = grouped.groupBy("band", "root").agg(F.count(F.lit(1)).cast("double").alias("c"))
        per_band = per_class.groupBy("band").agg(F.sum("c").alias("m"), F.sum(F.col("c") * F.col("c")).alias("cc"), F.max("c").alias("largest"))
        members_left, pairs_left = per_band.where("m > largest").agg(F.sum("m"), F.sum((F.col("m") * F.col("m") - F.col("cc")) / 2)).first()
        if not pairs_left:
            return links
        if step == "classes":
            step = "all"
        elif hubs > 1 and (pairs_left <= _PAIRS_PER_MEMBER * members_left or hubs > members_left):
            step = "classes"

        one = F.min(F.struct("node", *names)).alias("one")
        if step == "hubs":
            slot = F.pmod(F.xxhash64("node"), F.lit(hubs)).alias("slot")
            left, right = grouped, grouped.groupBy("band", slot).agg(F.min(F.struct("node", "root", *names)).alias("hub")).select("band", "hub.*")
        elif step == "classes":
            left = right = grouped.groupBy("band", "root").agg(one).select("band", "root", "one.*")
        else:
            left = right = grouped
        right = right.select("band", F.col("node").alias("hub"), F.col("root").alias("hub_root"), *[F.col(w).alias(f"hub_{w}") for w in names])
        near = (F.col("root") != F.col("hub_root")) & (_different_digits(names) <= most)
        if step == "hubs":
            # One link joins a text to a class; what else it is near to is found later.
            found = left.join(right, "band").where(near).groupBy(F.col("node").alias("a")).agg(F.min("hub_root").alias("b"))
        else:
            found = left.join(right, "band").where(near & (F.col("node") < F.col("hub")))
            found = found.select(F.least("root", "hub_root").alias("a"), F.greatest("root", "hub_root").alias("b")).distinct()
        links = links.union(stored(found, "twin-links"))
        if step == "all":
            return links
        hubs *= 16


def _band_keys(mark: str, most: int) -> Column:
    """Hashes of parts of a fingerprint, one of which is equal in any two with at most ``most`` different digits.

    The digits are cut into ``most + 4`` pieces, so at least four are equal.
    With the pieces in three sets, two of the four are in the same one: all
    pairs within a set are the parts.
    """
    pieces = min(most + 4, DIGITS)
    edges = [DIGITS * i // pieces for i in range(pieces + 1)]
    piece = [F.substring(mark, start + 1, end - start) for start, end in zip(edges, edges[1:])]
    pairs = [(i, j) for i in range(pieces) for j in range(i + 3, pieces, 3)]
    return F.array(*[F.xxhash64(F.lit(n), piece[i], piece[j]) for n, (i, j) in enumerate(pairs)])


def _different_digits(words: list[str]) -> Column:
    """In how many hexadecimal digits the numbers ``words`` differ from those of the hub."""
    bits = [F.col(w).bitwiseXOR(F.col(f"hub_{w}")) for w in words]
    # Each digit's four bits are gathered in its lowest one.
    halves = [b.bitwiseOR(F.shiftrightunsigned(b, 2)) for b in bits]
    lowest = [h.bitwiseOR(F.shiftrightunsigned(h, 1)).bitwiseAND(F.lit(0x1111111111111111)) for h in halves]
    return reduce(add, map(F.bit_count, lowest))
