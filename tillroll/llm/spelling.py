"""Grouping the spellings of a word that differ by one character.

If two words differ by one inserted, deleted or replaced character, one half
of either is a whole part of the other. So the search matches one half of a
word exactly and then extends it over the other half, with one error allowed:
once from the end of the words to the left, and once on reversed words, which
is to the right. It runs on an FM-index of the words, in which all places that
start with the text matched so far are one interval of sorted suffixes.

Words meet in a task if they may share a half. An index holds a bounded number
of characters; crowded halves are cut into several indexes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import small_side, stored

_INDEX_CHARACTERS = 1 << 18
_COUNTED_TOGETHER = 1 << 17  # different words that a task counts before it passes them on
_SEARCHED_TOGETHER = 1 << 10
_STEP = 16  # suffixes between two stored counts of an index
# In Latin-1, letters are kept, A to Z in lower case; all else separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters (A to Z and U+00C0 to U+00FF) of a text in Latin-1, A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str, least_length: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``: the runs of letters that occur often enough in all texts together.

    Null and empty texts have none, repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column("text"):
                found.update(letter_runs(value.as_py()))
                if len(found) >= _COUNTED_TOGETHER:
                    yield rows()
                    found.clear()
        yield rows()

    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    words = texts.mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class WordIndex:
    """An FM-index of different words, each ended by a delimiter of its own."""

    def __init__(self, words: list[str]):
        flat = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        self.letters, text = np.unique(flat, return_inverse=True)
        size, ends = len(text), text == 0
        # Suffixes are ranked by their first 1, 2, 4, ... characters.
        rank = np.where(ends, np.cumsum(ends) - 1, len(words) + text)
        length = 1
        while True:
            following = np.concatenate([rank[length:] + 1, np.zeros(min(length, size), np.int64)])
            both = rank * (size + len(self.letters) + len(words) + 2) + following
            order = np.argsort(both, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(both[order][1:] != both[order][:-1])])
            if rank.max() == size - 1:
                break
            length *= 2
        before = text[order - 1]
        # The word that follows the delimiter before each suffix that starts a word.
        self.started = (np.cumsum(ends) - 1)[order[before == 0] - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.letters)))])
        blocks = -(-(size + 1) // _STEP)
        self.before = np.full(blocks * _STEP, len(self.letters), np.min_scalar_type(len(self.letters)))
        self.before[:size] = before
        self.before = self.before.reshape(blocks, _STEP)
        kinds = len(self.letters) + 1
        per_block = np.bincount((self.before + np.arange(blocks)[:, None] * kinds).ravel(), minlength=blocks * kinds).astype(np.int32).reshape(blocks, kinds)
        self.counts = np.cumsum(per_block, axis=0, dtype=np.int32) - per_block

    def codes(self, characters: np.ndarray) -> np.ndarray:
        """The numbers of characters in this index; -1 for those that it lacks."""
        at = np.minimum(np.searchsorted(self.letters, characters), len(self.letters) - 1)
        return np.where(self.letters[at] == characters, at, -1)

    def _inside(self, places: np.ndarray) -> np.ndarray:
        return np.arange(_STEP, dtype=np.uint8) < (places % _STEP).astype(np.uint8)[:, None]

    def narrowed(self, places: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Edges of intervals after one more ``letter`` on the left."""
        block = places // _STEP
        same = self.before[block] == letter[:, None].astype(self.before.dtype)
        return self.first[letter] + self.counts[block, letter] + np.count_nonzero(same & self._inside(places), axis=1)

    def all_narrowed(self, places: np.ndarray) -> np.ndarray:
        """As ``narrowed``, for every letter: one row for each place."""
        block, kinds = places // _STEP, len(self.letters) + 1
        cells = np.where(self._inside(places), self.before[block], kinds - 1) + np.arange(len(places))[:, None] * kinds
        within = np.bincount(cells.ravel(), minlength=len(places) * kinds).reshape(-1, kinds)
        return (self.counts[block] + within)[:, :-1] + self.first[:-1]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched and an indexed word, by position, that are one edit apart.

        The last ``exact`` characters of a searched word are matched as they
        are; the edit is before or at their start. A pair may be found twice.
        """
        sizes = np.array([len(w) for w in words])
        text = self.codes(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32))
        starts = np.cumsum(sizes) - sizes
        # Searches in step: word, interval, characters left to match, and whether the edit was made.
        word, left, edited = np.arange(len(words)), sizes.copy(), np.zeros(len(words), bool)
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.first[1])
        found = []
        while len(word):
            done = edited & (left == 0)
            if done.any():
                none = np.zeros(int(done.sum()), np.int64)
                a, b = self.narrowed(low[done], none), self.narrowed(high[done], none)
                found.append((word[done][b > a], self.started[a[b > a]]))
            open_ = ~edited & (left <= (sizes - exact)[word])
            branches = [self._edits(open_, word, low, high, left, text, starts)] if open_.any() else []
            going = left > 0
            word, low, high, left, edited = word[going], low[going], high[going], left[going], edited[going]
            letter = text[starts[word] + left - 1]
            known = letter >= 0
            word, left, edited, letter = word[known], left[known] - 1, edited[known], letter[known]
            low, high = self.narrowed(low[known], letter), self.narrowed(high[known], letter)
            alive = high > low
            states = [(word[alive], low[alive], high[alive], left[alive], edited[alive]), *branches]
            word, low, high, left, edited = (np.concatenate(column) for column in zip(*states))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _edits(self, at: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, left: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple:
        """The searches ``at`` after an edit at their present place."""
        word, low, high, left = word[at], low[at], high[at], left[at]
        lows, highs = self.all_narrowed(low), self.all_narrowed(high)
        state, letter = np.nonzero(highs[:, 1:] > lows[:, 1:])
        letter += 1
        more = word[state], lows[state, letter], highs[state, letter], left[state]
        wanted = text[starts[word] + np.maximum(left, 1) - 1]
        replaced = (more[3] > 0) & (letter != wanted[state])
        missing = left > 0
        columns = [
            np.concatenate([more[0], more[0][replaced], word[missing]]),
            np.concatenate([more[1], more[1][replaced], low[missing]]),
            np.concatenate([more[2], more[2][replaced], high[missing]]),
            np.concatenate([more[3], more[3][replaced] - 1, left[missing] - 1]),
        ]
        return *columns, np.ones(len(columns[0]), bool)


def _search(table: pa.Table) -> pa.Table:
    """Pairs of near words among the rows of one index."""
    backwards = table.column("backwards")[0].as_py()
    words, counts = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    turned = [w[::-1] for w in words] if backwards else list(words)
    indexed, searched = (np.flatnonzero(table.column(c).to_numpy()) for c in ("indexed", "searched"))
    pairs = []
    if len(indexed):
        index = WordIndex([turned[i] for i in indexed])
        for at in range(0, len(searched), _SEARCHED_TOGETHER):
            block = searched[at : at + _SEARCHED_TOGETHER]
            sizes = np.array([len(turned[i]) for i in block])
            a, b = index.near([turned[i] for i in block], sizes // 2 if backwards else sizes - sizes // 2)
            pairs.append((block[a], indexed[b]))
    a, b = (np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    return pa.table([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(counts[b], pa.int64())], ["word", "near", "near_n"])


def _entries(words: DataFrame, buckets: int) -> DataFrame:
    """A row for each ``bucket`` in which a word is indexed, by direction; it is ``searched`` in one of them.

    A bucket holds all words with the same half, so a searched word meets all
    words there that may have its exact half.
    """

    def bucket(backwards: bool, length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        size = F.length("word")
        part = F.substring("word", F.lit(1), half) if backwards else F.substring("word", size - length + half + 1, length - half)
        return F.pmod(F.xxhash64(F.lit(backwards), part), F.lit(buckets))

    def entries(backwards: bool) -> Column:
        own = bucket(backwards, F.length("word"))
        places = F.array_distinct(F.array(own, *[bucket(backwards, F.length("word") + more) for more in (-1, 1)]))
        return F.transform(places, lambda b: F.struct(F.lit(backwards).alias("backwards"), b.alias("bucket"), (b == own).alias("searched")))

    return words.select("word", "n", F.explode(F.concat(entries(False), entries(True))).alias("entry")).select("word", "n", "entry.*")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word`` and ``near`` of words that are one edit apart, with the count ``near_n``.

    ``words`` has each ``word``, of two or more characters, once with its
    count ``n``. A pair may come twice.
    """
    characters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    entries = _entries(words, 2 * characters // _INDEX_CHARACTERS + 1)
    parts = F.ceil(F.sum(F.length("word") + 1) / (2 * _INDEX_CHARACTERS)).cast("int").alias("parts")
    crowded = stored(entries.groupBy("backwards", "bucket").agg(parts).where("parts > 1"), "crowded-halves")
    # A searched word visits all indexes of its bucket, an indexed one lies in one.
    placed = entries.join(small_side(crowded), ["backwards", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("home", F.pmod(F.xxhash64("word"), F.col("parts"))).withColumn("index", F.explode(F.expr("sequence(0, parts - 1)")))
    placed = placed.withColumn("indexed", F.col("index") == F.col("home")).where("indexed or searched")
    rows = placed.select("backwards", "bucket", "index", "word", "n", "indexed", "searched")
    return rows.groupBy("backwards", "bucket", "index").applyInArrow(_search, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, factor: int = 2) -> DataFrame:
    """Each word with its usual form: the most frequent word near it, if ``factor`` times as frequent.

    Ties go to the first in code-point order. ``root`` is reached by following
    forms to the last; a word without a form is its own. ``n_near`` counts the
    near words and ``form_n`` is the count of the form.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words).groupBy("word", "near").agg(F.max("near_n").alias("near_n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    near = stored(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "near-words")
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best.near_n") >= factor * F.col("n"), F.col("best")).alias("best"))
    found = stored(joined.select("word", F.col("best.near").alias("form"), "n", "n_near", F.col("best.near_n").alias("form_n")), "word-forms")

    # Each turn doubles how far a word looks ahead; counts at least double with each form.
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
