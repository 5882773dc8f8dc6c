"""Removing lines that follow a template found in many documents.

Lines are parsed by a tree of fixed depth, as log lines are: first by their
number of tokens, then by their leading tokens. In a leaf, lines that share a
frequent token are compared with the most frequent token of each place; those
that agree in most places are one template, and the places where they differ
are its variable fields. A leaf can hold several templates. Other lines are
templates of their own, with fields for tokens that contain a digit. A template that recurs across enough different
documents is boilerplate, and its lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import small_side, stored

LEADING_TOKENS = 3
ANCHORS = 3  # frequent tokens by which a line looks for its template
LONG_LINE = 50  # longer lines are passages, which two texts hardly share by chance


def _tokens(line: Column) -> Column:
    """The tokens of a line; those with a digit become a variable field."""
    tokens = F.filter(F.split(line, r"\s+"), lambda t: t != "")
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), F.lit("<*>")).otherwise(t))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with a token: its place, leaf, a hash of all tokens and one of each after the leading ones."""
    # The outer explode keeps the optimizer from splitting each text a second
    # time in a filter, and only hashes of the text go on with its lines.
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"))
    lines = texts.select("id", "text_key", F.posexplode_outer("lines").alias("line", "content")).where(F.col("content").rlike(r"\S"))
    lines = lines.select("id", "text_key", "line", _tokens(F.col("content")).alias("tokens"))
    return lines.select(
        "id",
        "text_key",
        "line",
        F.size("tokens").alias("size"),
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"),
        F.xxhash64("tokens").alias("own"),
        F.transform(F.slice("tokens", LEADING_TOKENS + 1, F.size("tokens")), lambda t: F.hash(t)).alias("rest"),
    )


def _marks(places: Column) -> Column:
    """An array that is true at the given places."""
    ordered = F.array_sort(places)
    gaps = F.arrays_zip(ordered.alias("at"), F.concat(F.array(F.lit(-1)), ordered).alias("last"))
    runs = F.transform(F.filter(gaps, lambda g: g["at"].isNotNull()), lambda g: F.concat(F.array_repeat(F.lit(False), g["at"] - g["last"] - 1), F.array(F.lit(True))))
    return F.flatten(runs)


def drop_template_lines(docs: DataFrame, key: str, text: str, least_documents: int = 5, least_tokens: int = 3, least_constant: float = 0.6) -> DataFrame:
    """``docs`` without the lines of recurring templates; adds ``dropped_lines``.

    A template recurs if at least ``least_documents`` different texts have it;
    copies of one text count once. A line has a template with variable fields
    if it agrees with at least ``least_constant`` of the places after the
    leading tokens. Shorter lines
    than ``least_tokens`` always stay. Lines of over ``LONG_LINE`` tokens recur
    from two texts on if they are equal, and stay in the text of the smallest
    key, so that near copies are not all emptied. Null and empty texts stay as they are,
    repeated rows are treated alike, and a column ``dropped_lines`` of
    ``docs`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    places = stored(_lines(docs, key, text), "line-places").where(F.col("size") >= least_tokens).withColumn("long", F.col("size") > LONG_LINE)

    general = _general_templates(places, least_documents, least_constant)
    placed = places.join(small_side(stored(general, "templates")), "own", "left")
    placed = placed.select("id", "text_key", "line", "long", F.coalesce("template", "own").alias("template"), F.col("template").isNotNull().alias("general"))
    once = placed.groupBy("template", "text_key", "long").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id")).alias("least"), F.max("general").alias("general"))
    recurring = once.groupBy("template", "long").agg(F.count(F.lit(1)).alias("texts"), F.min(F.struct("least", "text_key")).alias("first"), F.max("general").alias("general"))
    recurring = recurring.where(F.col("general") | (F.col("texts") >= least_documents) | F.col("long") & (F.col("texts") > 1))
    recurring = recurring.select("template", F.when(F.col("long"), F.col("first.text_key")).alias("kept_in"))
    dropped = placed.join(small_side(stored(recurring, "recurring-templates")), "template").where("not text_key <=> kept_in")
    dropped = dropped.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("line").alias("_dropped"))
    dropped = dropped.select("_id", "_key", F.size("_dropped").alias("_count"), _marks(F.col("_dropped")).alias("_dropped"))

    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    joined = docs.withColumn("_text_key", F.xxhash64(text)).join(dropped, same, "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.coalesce(F.get("_dropped", i), F.lit(False)))
    cleaned = F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce("_count", F.lit(0)).alias("dropped_lines"))


def _general_templates(places: DataFrame, least_documents: int, least_constant: float) -> DataFrame:
    """``own`` and ``template`` of the lines that follow a recurring template with variable fields."""
    # Only leaves with enough lines, not all equal, can have fields of their own.
    mixed = places.groupBy("leaf").agg(F.min("own").alias("a"), F.max("own").alias("b"), F.count(F.lit(1)).alias("lines"))
    mixed = stored(mixed.where((F.col("a") != F.col("b")) & (F.col("lines") >= least_documents)).select("leaf"), "mixed-leaves")
    variants = places.where(F.col("size") > LEADING_TOKENS).join(small_side(mixed), "leaf").select("leaf", "own", "rest")
    variants = stored(variants.groupBy("leaf", "own").agg(F.first("rest").alias("rest"), F.count(F.lit(1)).alias("lines")), "line-variants")

    tokens = variants.select("leaf", "own", "lines", F.size("rest").alias("size"), F.posexplode("rest").alias("place", "token"))
    frequent = tokens.groupBy("leaf", "place", "token").agg(F.sum("lines").alias("n")).where(F.col("n") >= least_documents)
    found = tokens.join(frequent, ["leaf", "place", "token"]).groupBy("own", "size").agg(F.sort_array(F.collect_list(F.struct("n", "place", "token")), False).alias("anchors"))
    # The others have too few frequent tokens to agree with any template.
    found = found.where(F.size("anchors") >= least_constant * F.col("size")).select("own", F.explode(F.slice("anchors", 1, ANCHORS)).alias("anchor"))
    group = F.xxhash64("leaf", "anchor.place", "anchor.token").alias("template")
    anchored = stored(variants.join(found, "own").select("own", "rest", "lines", group), "anchored-lines")

    usual = anchored.select("template", "lines", F.posexplode("rest").alias("place", "token")).groupBy("template", "place", "token").agg(F.sum("lines").alias("n"))
    usual = usual.where(F.col("n") >= least_documents).groupBy("template", "place").agg(F.max(F.struct("n", "token")).alias("most"))
    usual = usual.groupBy("template").agg(F.map_from_entries(F.collect_list(F.struct("place", "most.token"))).alias("usual"))
    agreeing = F.size(F.filter("rest", lambda t, i: F.col("usual")[i] == t))
    members = stored(anchored.join(usual, "template").where(agreeing >= least_constant * F.size("rest")).select("own", "template"), "template-lines")
    texts = places.select("own", "text_key").join(members, "own").distinct().groupBy("template").agg(F.countDistinct("text_key").alias("texts"))
    recurring = texts.where(F.col("texts") >= least_documents)
    return members.join(recurring, "template").groupBy("own").agg(F.max(F.struct("texts", "template")).alias("best")).select("own", "best.template")
