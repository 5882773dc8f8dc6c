"""Chat training texts from every speaker's point of view.

For each speaker of a conversation the dialogue is rendered with that speaker
as the assistant and all others as users by name. Loss masks mark what the
assistant says, so one dialogue teaches every part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which the marks of a turn are no marks: they get blanks inside."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _rendered(turns: Column, speaker: Column) -> Column:
    """The dialogue's text and the spans of it that ``speaker`` says."""

    def head(turn: Column) -> Column:
        role = F.when(turn["speaker"] == speaker, F.lit("assistant")).when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
        return F.concat(F.lit("<|im_start|>"), role.otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))

    def step(acc: Column, turn: Column) -> Column:
        begin = acc["size"] + F.length(head(turn))
        # The end mark is learnt too: the assistant has to know when to stop.
        end = begin + F.length(turn["text"]) + F.lit(len("<|im_end|>"))
        own = (turn["speaker"] == speaker) & ~turn["context"]
        spans = F.when(own, F.concat(acc["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(acc["spans"])
        return F.struct((end + 1).alias("size"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform(turns, lambda t: F.concat(head(t), t["text"], F.lit("<|im_end|>\n"))), "")
    return F.struct(text.alias("text"), F.aggregate(turns, start, step)["spans"].alias("spans"))


def speaker_views(turns: DataFrame, conversation: str, turn: str, speaker: str, text: str, part_turns: int = 1000, context_turns: int = 50) -> DataFrame:
    """One row per conversation part and speaker: the dialogue as that speaker's lesson.

    Returns ``conversation``, ``part``, ``speaker``, ``n_turns``, ``text`` and
    ``spans``, the code point ranges of the text that count for the loss.
    Conversations are cut after every ``part_turns`` turn numbers, so no row
    grows without bound; each part has the speakers that speak in it. A part
    starts with the first and the latest system turn of earlier parts and what
    was said in the ``context_turns`` turn numbers before it. These do not
    count for the loss or in ``n_turns``. The system prompt is context and
    never a speaker. Repeated rows count once.

    A missing speaker is called "unknown", a missing text is empty, turns
    without a number are the last part, and rows without a conversation are
    left out. Marks of a turn inside texts and names get blanks, so they stay
    text, and white space in names becomes one blank.
    """
    name = _plain(F.regexp_replace(F.coalesce(speaker, F.lit("unknown")), r"\s+", " "))
    said = [F.col(turn).alias("turn"), name.alias("speaker"), _plain(F.coalesce(text, F.lit(""))).alias("text")]
    rows = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("conversation"), F.floor(F.col(turn) / part_turns).alias("part"), *said)
    own = rows.withColumn("context", F.lit(False))

    following = F.col("part") + 1
    recent = rows.where((F.col("turn") >= following * part_turns - context_turns) & (F.col("speaker") != SYSTEM)).withColumn("part", following)
    prompt = F.when(F.col("speaker") == SYSTEM, F.struct("turn", "speaker", "text"))
    parts = rows.groupBy("conversation", "part").agg(F.min(prompt).alias("first"), F.max(prompt).alias("latest"))
    before = Window.partitionBy("conversation").orderBy(F.col("part").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    prompts = parts.select("conversation", "part", F.array(F.min("first").over(before), F.max("latest").over(before)).alias("prompts"))
    prompts = prompts.select("conversation", "part", F.explode("prompts").alias("prompt")).where("prompt is not null").select("conversation", "part", "prompt.*")
    context = recent.unionByName(prompts).withColumn("context", F.lit(True))

    # System turns of other parts come first, then all others by number.
    ordered = F.struct((~(F.col("context") & (F.col("speaker") == SYSTEM))).alias("later"), "turn", "speaker", "text", "context")
    dialogues = own.unionByName(context).groupBy("conversation", "part").agg(F.array_sort(F.collect_set(ordered)).alias("turns"))
    speakers = F.transform(F.filter("turns", lambda t: ~t["context"] & (t["speaker"] != SYSTEM)), lambda t: t["speaker"])
    views = dialogues.select("*", F.explode(F.array_distinct(speakers)).alias("speaker"))
    views = views.withColumn("view", _rendered(F.col("turns"), F.col("speaker")))
    return views.select("conversation", "part", "speaker", F.size(F.filter("turns", lambda t: ~t["context"])).alias("n_turns"), "view.text", "view.spans")
