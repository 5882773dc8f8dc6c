"""Phrases whose words stand together far more often than by chance.

1. Texts are turned into numbers: each chunk of texts numbers its own words,
   and the frequent words of all chunks then get numbers that count upwards
   over the whole corpus. No word table is sent to every task.
2. Each phrase of two or three frequent words is packed into one number and
   scrambled by a reversible permutation. Its leading bits, the quotient, name
   its place in a counting filter; only the remainder is stored, with a count.
   As the permutation can be undone, phrases are never confused or estimated.
3. Filters are sorted, so those of the same range of quotients merge like
   sorted lists. The permutation spreads phrases evenly over the filters,
   however common their words are.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.sharding import number_rows
from tillroll.llm.storage import small_side, stored

_CHUNK_WORDS = 1 << 20  # words that a task numbers, and later counts, together
_SLICE = 1 << 22  # bytes of a long text that are split into words at once
_FILTER_PHRASES = 1 << 21  # words of text for which there is one filter
_BREAK = b","
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 44 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_ROUND_KEYS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _ones(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


class PackedPhrases:
    """Phrases of up to three words, whose numbers have ``bits`` bits, as scrambled numbers.

    The leading bits of a scrambled number name one of about ``filters``
    filters; at most 64 bits remain.
    """

    def __init__(self, bits: int, filters: int):
        self.word = bits + bits % 2
        self.half = 3 * self.word // 2
        self.leading = min(max((filters - 1).bit_length(), 2 * self.half - 64), self.half)
        self.rest = 2 * self.half - self.leading

    def _scrambled(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x + key) * np.uint64(0xFF51AFD7ED558CCD)
        return (x ^ (x >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(64 - self.half)

    def pack(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filter of each phrase and what remains of its number there."""
        middle, rest = np.uint64(self.word // 2), np.uint64(self.half - self.leading)
        left = (first << middle) | (second >> middle)
        right = ((second & _ones(self.word // 2)) << np.uint64(self.word)) | third
        for key in _ROUND_KEYS:
            left, right = right, left ^ self._scrambled(right, key)
        return left >> rest, ((left & _ones(int(rest))) << np.uint64(self.half)) | right

    def unpack(self, name: int, numbers: np.ndarray) -> list[np.ndarray]:
        """The three words of each phrase in the filter ``name``."""
        middle, rest = np.uint64(self.word // 2), np.uint64(self.half - self.leading)
        left = (numbers >> np.uint64(self.half)) | (np.uint64(name) << rest)
        right = numbers & _ones(self.half)
        for key in _ROUND_KEYS[::-1]:
            left, right = right ^ self._scrambled(left, key), left
        second = ((left & _ones(self.word // 2)) << middle) | (right >> np.uint64(self.word))
        return [left >> middle, second, right & _ones(self.word)]


def filter_of(numbers: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A counting quotient filter of different sorted ``numbers`` of ``bits`` bits.

    Quotients are not stored, only how many numbers each of them has.
    Remainders take whole bytes. Counts take one byte; those of 255 or more
    are listed apart.
    """
    width = min(max(-(-(bits - len(numbers).bit_length()) // 8), 0), 7)
    runs = np.bincount((numbers >> np.uint64(8 * width)).astype(np.int64), minlength=1)
    return {
        "width": width,
        "runs": runs.astype(np.uint32).tobytes(),
        "remainders": numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
        "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(),
        "large": counts[counts >= 255].astype(np.int64).tobytes(),
    }


def filter_content(width: int, runs: bytes, remainders: bytes, counts: bytes, large: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and counts that a filter holds."""
    counts, sizes = np.frombuffer(counts, np.uint8).astype(np.int64), np.frombuffer(runs, np.uint32)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    numbers = np.zeros((len(counts), 8), np.uint8)
    numbers[:, :width] = np.frombuffer(remainders, np.uint8).reshape(len(counts), width)
    return numbers.view("<u8").ravel() | (np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(8 * width)), counts


def merged(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different numbers with their added counts; sorted runs in the input are merged."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    return numbers[starts], np.add.reduceat(counts[order], starts)


_CHUNKS = pa.schema([("chunk", pa.string()), ("language", pa.string()), ("codes", pa.binary()), ("word", pa.binary()), ("code", pa.int32()), ("n", pa.int64())])


def _chunk_rows(language: str, lexicon: dict, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    chunk, codes, words = uuid.uuid4().hex, np.concatenate(parts), len(lexicon) - 1
    yield pa.RecordBatch.from_pylist([{"chunk": chunk, "language": language, "codes": codes.tobytes()}], _CHUNKS)
    counts = np.bincount(codes, minlength=words + 1)[1:]
    columns = [[chunk] * words, [language] * words, [None] * words, list(lexicon)[1:], np.arange(1, words + 1), counts]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CHUNKS.types)], schema=_CHUNKS)


def _numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the word numbers of each chunk and language, and one for each of its words.

    Number 0 stands for a break that no phrase crosses.
    """
    chunks, size = {}, 0
    for batch in batches:
        for language, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
            if language not in chunks:
                lexicon = defaultdict(None, {_BREAK: 0})
                lexicon.default_factory = lexicon.__len__
                chunks[language] = lexicon, []
            lexicon, parts = chunks[language]
            text, at = text.translate(_FOLD), 0
            while at < len(text):
                end = text.find(b" ", at + _SLICE)
                end = end if end >= 0 else len(text)
                words = text[at:end].replace(_BREAK, b" , ").split()
                parts.append(np.fromiter(map(lexicon.__getitem__, words), np.uint32, len(words)))
                size, at = size + len(words), end
            parts.append(np.zeros(1, np.uint32))
            if size >= _CHUNK_WORDS:
                for name, content in chunks.items():
                    yield from _chunk_rows(name, *content)
                chunks, size = {}, 0
    for name, content in chunks.items():
        yield from _chunk_rows(name, *content)


_FILTERS = pa.schema([("filter", pa.int64()), ("width", pa.int64()), *[(name, pa.binary()) for name in ("runs", "remainders", "counts", "large")]])


def _phrase_filters(chunks: DataFrame, packed: PackedPhrases) -> DataFrame:
    """Filters with the phrases of ``chunks``, which have ``codes`` and the corpus numbers of frequent ones."""

    def filters(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([*parts, np.zeros(2, np.uint64)])
        first, second, third = words[:-2], words[1:-1], words[2:]
        pair = (first > 0) & (second > 0)
        triple = pair & (third > 0)
        none = np.zeros(int(pair.sum()), np.uint64)
        columns = [np.concatenate([a[pair], b[triple]]) for a, b in [(first, first), (second, second)]] + [np.concatenate([none, third[triple]])]
        names, numbers = packed.pack(*columns)
        order = np.argsort(names.astype(np.uint16) if packed.leading <= 16 else names, kind="stable")
        names, numbers = names[order], numbers[order]
        edges = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1, [len(names)]]) if len(names) else [0]
        rows = []
        for start, end in zip(edges, edges[1:]):
            different, counts = np.unique(numbers[start:end], return_counts=True)
            rows.append({"filter": int(names[start]), **filter_of(different, counts, packed.rest)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _FILTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for at in range(len(batch)):
                codes = np.frombuffer(batch.column("codes")[at].as_buffer(), np.uint32)
                ids = batch.column("ids")[at].values
                numbers = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
                numbers[ids.field("code").to_numpy()] = ids.field("number").to_numpy()
                parts.append(numbers[codes])
                size += len(codes)
                if size >= _CHUNK_WORDS:
                    yield from filters(parts)
                    parts, size = [], 0
        if parts:
            yield from filters(parts)

    return chunks.mapInArrow(count, "filter long, width long, runs binary, remainders binary, counts binary, large binary")


def _frequent_phrases(filters: DataFrame, packed: PackedPhrases, least: int) -> DataFrame:
    """The word numbers ``w1``, ``w2`` and ``w3`` (0: none) of phrases, and how often they occur."""

    def merge(table: pa.Table) -> pa.Table:
        content = [filter_content(*row.values()) for row in table.drop_columns("filter").to_pylist()]
        numbers, counts = merged(*map(np.concatenate, zip(*content)))
        kept = counts >= least
        words = packed.unpack(table.column("filter")[0].as_py(), numbers[kept])
        return pa.table([*[w.astype(np.int64) for w in words], counts[kept]], ["w1", "w2", "w3", "a"])

    return filters.groupBy("filter").applyInArrow(merge, "w1 long, w2 long, w3 long, a long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact beyond 64 bits."""
    wide = [c.cast("decimal(18,0)") for c in (a, left, right)]
    return F.call_function("div", (wide[0] * wide[0]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def collocations(docs: DataFrame, text: str, language: str, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words in each language that bind their words most.

    ``text`` is lower-cased (A to Z) and cut into pieces at punctuation and
    line ends, and these into words at blanks. A phrase occurs at least
    ``least`` times, ``a``. Cut in two, its parts occur ``l`` and ``r`` times,
    and its score is a million times ``a * a / (l * r)``, for the cut that
    scores lowest. A pair is left out if ``covered`` percent of its uses are
    within one longer phrase. ``n`` counts all words of the language.

    Null and empty texts have no words; a null language is ``und``; repeated
    rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("language"), F.col(text).cast("binary").alias("text")).where("text is not null")
    chunks = stored(texts.mapInArrow(_numbered_words, "chunk string, language string, codes binary, word binary, code int, n long"), "word-chunks")

    lexicons = chunks.where("word is not null").select("chunk", "language", "word", "code", "n")
    counted = stored(lexicons.groupBy("language", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = stored(counted.groupBy("language").agg(F.sum("n").alias("total")), "language-words")
    frequent, size = number_rows(counted.where(F.col("n") >= least), [F.col("language"), F.col("word")], "number")
    words = stored(frequent.select("language", F.col("word").cast("string").alias("word"), "n", (F.col("number") + 1).alias("number")), "frequent-words")

    known = lexicons.join(small_side(words.select("language", F.col("word").cast("binary").alias("word"), "number")), ["language", "word"])
    ids = known.groupBy("chunk").agg(F.collect_list(F.struct("code", "number")).alias("ids"))
    numbered = chunks.where("codes is not null").select("chunk", "codes").join(ids, "chunk").select("codes", "ids")
    corpus_words = totals.agg(F.sum("total")).first()[0] or 0
    packed = PackedPhrases(size.bit_length(), corpus_words // _FILTER_PHRASES + 1)
    phrases = stored(_frequent_phrases(_phrase_filters(numbered, packed), packed, least), "phrases")

    scored = _scored(phrases, words, covered)
    ranked = scored.join(small_side(totals), "language")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First within parts of a language, so that no task sorts all its phrases.
    part = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = ranked.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("language", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _scored(phrases: DataFrame, words: DataFrame, covered: int) -> DataFrame:
    """All phrases but covered pairs, with their text and the counts of the cut that scores lowest."""

    def side(number: str, prefix: str) -> DataFrame:
        return small_side(words.select(F.col("number").alias(number), F.col("word").alias(f"{prefix}_word"), F.col("n").alias(f"{prefix}_n"), *(["language"] if prefix == "first" else [])))

    triples = phrases.where("w3 > 0")
    pairs = phrases.where("w3 = 0").select("w1", "w2", "a").join(side("w1", "first"), "w1").join(side("w2", "second"), "w2")
    pairs = stored(pairs, "pairs")

    longer = triples.select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("part"))
    longer = longer.select("part.*").groupBy("w1", "w2").agg(F.max("a").alias("most"))
    free = pairs.join(longer, ["w1", "w2"], "left").where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a")))
    two = free.select("language", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"))

    start = pairs.select("w1", "w2", "language", F.concat_ws(" ", "first_word", "second_word").alias("start"), F.col("first_n"), F.col("a").alias("start_a"))
    end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("second_word").alias("end"), F.col("second_n").alias("last_n"), F.col("a").alias("end_a"))
    three = triples.join(start, ["w1", "w2"]).join(end, ["w2", "w3"])
    early, late = (_score(F.col("a"), F.col(x), F.col(y)) for x, y in [("first_n", "end_a"), ("start_a", "last_n")])
    three = three.withColumn("early", early <= late).select(
        "language",
        F.concat_ws(" ", "start", "end").alias("phrase"),
        "a",
        F.when(F.col("early"), F.col("first_n")).otherwise(F.col("start_a")).alias("l"),
        F.when(F.col("early"), F.col("end_a")).otherwise(F.col("last_n")).alias("r"),
    )
    return two.union(three).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
