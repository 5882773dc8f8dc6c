"""Corpus jobs on a small folder of tables, every column compared with plain Python.

All names, addresses and numbers in the texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from conftest import data_dir
from tillroll.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TABLES = ["documents", "pages", "benchmark", "labels", "conversations"]


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def changed(text, *places):
    words = text.split(" ")
    for place in places:
        words[place] = "Other"
    return " ".join(words)


ITEMS = [("q2", prose(20, 13)), ("q10", prose(21, 40)), ("q3", "Short ITEM"), ("q4", "..."), ("q5", None), ("q2", prose(20, 13))]
PERSONAL = (
    "\U0001f600 é Mail a.b@c.example or x@y, not @z.example. Hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5; "
    "card 4111 1111 1111 1111, no card 4111 1111 1111 1112; call +44 (0)20 7946 0958 or +1 23."
)
TEXTS = [
    None, "", " \t\n", "two words", "Two WORDS", "two words",
    prose(1), prose(1).upper(), changed(prose(1), 40), changed(prose(1), 10, 30, 50, 70), prose(2), prose(2),
    PERSONAL, PERSONAL + " " * 50_000 + "b@c.example",
    prose(3, 20) + " " + ITEMS[0][1].upper() + ", " + prose(4, 20), prose(5, 2000) + " " + ITEMS[0][1], ITEMS[1][1][6:], "a short item!", "shorter items",
    prose(6, 30_000), "É " * 13,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    # "id", "size" and "found" are names that the jobs use too.
    docs = [(i * 7, t, "web", "en", "x", -1, None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, id string, size int, found string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = {r[key]: r.asDict() for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def column(rows, *names):
    return {key: tuple(row[n] for n in names) for key, row in rows.items()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicate_groups(spark, tables):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i * 7] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # as many rounds as a chain of links can need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = by_id(jobs.near_duplicate_groups(spark, tables))
    assert column(found, "n_shingles", "component_id", "kept") == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_document_personal_data(spark, tables):
    found = by_id(jobs.document_personal_data(spark, tables))
    seen = Counter()
    for i, text in enumerate(TEXTS):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, fits)) in enumerate(RULES.items()) for m in re.finditer(pattern, text or "") if fits(m[0])]
        counts, row = Counter(s[2] for s in spans), found[i * 7]
        assert [row[f"n_{kind}"] for kind in RULES] == [counts[kind] for kind in RULES]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert row["base_sha256"] == sha256(",".join(listed))
        every = row["spans"].split(",") if row["spans"] else []
        assert set(listed) <= set(every) and row["n_found"] == len(every)
        seen += counts
    assert set(seen) == set(RULES)


def test_sharded_documents(spark, tables):
    found = by_id(jobs.sharded_documents(spark, tables, 4))
    raw = {i * 7: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert column(found, "size", "text_crc32", "law", "grown_shard") == {i: (len(b) + 16, zlib.crc32(b), "rows", None) for i, b in raw.items()}
    slots = {}
    for row in found.values():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_benchmark_contamination(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text in ITEMS:
        w = words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    want = {}
    for i, text in enumerate(TEXTS):
        w, hit, items = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if named := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= named
        want[i * 7] = (len(w), len(hit), len(items), sha256(",".join(sorted(items))), 0 < len(w) <= 20 * len(hit))
    found = by_id(jobs.benchmark_contamination(spark, tables))
    assert column(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert {(n > 0, bad) for _, n, _, _, bad in want.values()} == {(True, True), (True, False), (False, False)}


def test_archived_pages(spark, tmp_path):
    pages = ["<p>é</p>" * 20, None, "", "tiny", "tiny", "<p>é</p>" * 20, "x" * 99, "x" * 99, "x" * 100, "x" * 100, "y" * 300_000, "<p>é</p>" * 20]
    rows = [(50 - i, f"http://host{i % 2}.example/{i}", html) for i, html in enumerate(pages)]
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").schema
    filled = [tuple({"page_id": i, "url": url, "html": html}.get(f.name) for f in schema) for i, url, html in rows]
    for field in schema:
        field.nullable = True
    spark.createDataFrame(filled, schema).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    want = {}
    for i, _, html in rows:
        same = min(j for j, _, other in rows if (other or "") == (html or ""))
        raw = (html or "").encode()
        first = same if len(raw) >= 100 and same != i else None
        want[i] = (len(raw), hashlib.sha256(raw).hexdigest(), "response" if first is None else "revisit", first)
    found = by_id(jobs.archived_pages(spark, str(tmp_path)), "page_id")
    assert column(found, "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_document_quality(spark, tmp_path):
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(200)}
    texts = {i: " ".join(random.Random(i).choices(["calm", "river", "stone"] if i % 2 else ["BUY", "now!!", "$$$"], k=20)) for i in held_out} | {0: "", 1: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/right/documents.parquet")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/wrong/documents.parquet")
    # Labels of held-out rows must not matter, so in one folder they are wrong.
    for folder, flip in (("right", 0), ("wrong", 1)):
        labels = [(i, (i % 2) ^ (flip & held_out[i])) for i in texts]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    found, other = (by_id(jobs.document_quality(spark, f"{tmp_path}/{folder}")) for folder in ("right", "wrong"))
    assert column(found, "held_out") == {i: (h,) for i, h in held_out.items()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in found.values())
    assert all(found[i]["predicted"] == i % 2 for i in texts if i > 1)
    assert column(other, "score") == {i: (pytest.approx(r["score"], abs=1e-9),) for i, r in found.items()}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.conversation_views, jobs.archived_pages, jobs.near_duplicate_groups, jobs.document_personal_data, jobs.document_quality,
    jobs.documents_without_boilerplate, jobs.mixed_documents, jobs.sharded_documents, jobs.benchmark_contamination, jobs.page_main_text, jobs.phrase_collocations,
], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
