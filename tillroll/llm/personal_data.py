"""Finding emails, IP addresses, card and phone numbers, also disguised ones.

Plain forms are found in the text itself. For disguised ones the text is
rewritten: look-alike characters become plain ones, spelled digits become
digits, and "(at)" or "dot" become signs. Each rewritten piece remembers where
it came from, so what is found in the rewritten text is reported at its place
in the source. A disguised find never replaces or overlaps a plain one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only at the first digit of a number and never giving digits back
# finds the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the plain forms in a text, in order."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


# Cyrillic and Greek letters that look like the Latin letter below them.
_LOOK_ALIKE = str.maketrans(
    "авекмнорстухіјѕАВЕКМНОРСТУХІЈЅαοερνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abekmhopctyxijsABEKMHOPCTYXIJSaoepvABEZHIKMNOPTYX",
) | {0xFF01 + i: 0x21 + i for i in range(94)}  # full-width forms of ASCII
_ODD_CHARACTER = re.compile(r"[Ͱ-ϿЀ-ӿ！-～]")

_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
# A run of blanks is entered only at its start and never given back, so a long
# one is read once.
_BLANKS = r"(?:(?<!\s)\s++)?+"
_DISGUISE = re.compile(
    rf"""(?P<gone>[\u200B-\u200D\u2060\uFEFF\u00AD])
    | (?P<at>{_BLANKS}[\[({{{{<]\s*+(?:at|@|arroba|arobase)\s*+[\])}}}}>]\s*+
        | (?<!\s)\s++(?:at|arroba|arobase)\s++(?=[a-z0-9-]++(?:\s*+[\[({{{{<]\s*+dot\s*+[\])}}}}>]\s*+|\s++dot\s++)[a-z0-9]))
    | (?P<dot>{_BLANKS}[\[({{{{<]\s*+(?:dot|punkt|punto|point|\.)\s*+[\])}}}}>]\s*+ | (?<=[a-z0-9])\s++dot\s++(?=[a-z0-9]))
    | (?P<plus>\bplus\s++(?={_DIGIT}\b|[0-9]))
    | \b(?P<digit>{_DIGIT})\b(?:[\s,-]++(?={_DIGIT}\b))?""",
    re.IGNORECASE | re.VERBOSE | re.ASCII,
)


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Finds in the rewritten text, as source spans that touch no plain one."""
    looked = text.translate(_LOOK_ALIKE) if not text.isascii() and _ODD_CHARACTER.search(text) else text
    pieces, at, size, places, sources = [], 0, 0, [0], [0]
    for match in _DISGUISE.finditer(looked):
        new = {"gone": "", "at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) if match.lastgroup != "digit" else _DIGITS[match["digit"].lower()]
        pieces += [looked[at : match.start()], new]
        size += match.start() - at
        # The new text stands for the whole match; after it places run in step again.
        places += [size, size + len(new)]
        sources += [match.start(), match.end()]
        size, at = size + len(new), match.end()
    if not pieces and looked is text:
        return []
    pieces.append(looked[at:])

    def source(place: int) -> int:
        i = bisect_right(places, place) - 1
        return sources[i] + place - places[i]

    found = []
    for start, end, kind in plain_spans("".join(pieces)):
        # The end is mapped through the last character, so a rewritten one
        # counts with all of its source.
        last = bisect_right(places, end - 1) - 1
        rewritten = last + 1 < len(places) and places[last + 1] == end
        span = source(start), sources[last + 1] if rewritten else source(end - 1) + 1, kind
        if all(span[1] <= a or b <= span[0] for a, b, _ in plain):
            found.append(span)
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])


def personal_data(text: str) -> Column:
    """Spans of personal data in a text column, by start and then kind.

    Positions count code points from 0, ends are exclusive. Null and empty
    texts have no spans.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            plain = plain_spans(text)
            spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, b, k, d in sorted(spans, key=lambda s: (s[0], s[2]))])
        return pa.array(rows, pa.list_(_SPAN))

    return find.asNondeterministic()(F.col(text))


def masked_text(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(acc: Column, span: Column) -> Column:
        before = F.substring(F.col(text), acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        more = F.when(span["start"] >= acc["at"], F.concat(before, F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(acc["done"], more).alias("done"), F.greatest(acc["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, F.length(text))))
