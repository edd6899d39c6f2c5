"""Personal data in texts, found and removed with Spark's own functions only.

Regular expressions propose spans, checksums confirm them, and words nearby
adjust their score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents, free_name

CONTEXT = 40       # characters on each side in which context words count
LEAST_SCORE = 0.5  # spans with a lower score are not reported
BLOCK = 128        # matches of a text that are gathered together
PAGE = 1000        # characters by which a text is cut up to reach any place in it fast
FAR = 1 << 30      # a distance that no two places in a text have

# Characters of a bank account number by the country code that it starts with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """One character, with the number that starts there as group 1.

    A code in front that looks like a number's start thus hides no number. A
    country code without a known length takes in all that may belong to it.
    """
    codes = {length: names.replace(" ", "|") for length, names in IBAN_LENGTHS.items()}
    forms = [rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
             for length, names in codes.items()]
    other = rf"(?!{'|'.join(codes.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})"
            rf"(?=((?:{'|'.join([*forms, other])})(?![A-Za-z0-9])))[A-Z]")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _ip(match: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def _iban(match: Column) -> Column:
    """Mod-97 over the number with its first four characters moved to the end."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    rest = F.aggregate(
        F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int")), F.lit(0),
        lambda left, value: (left * F.when(value > 9, 100).otherwise(10) + value) % 97)
    return F.length(compact).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """What to look for; ``base`` kinds are reported whatever their score.

    With a ``group`` the pattern matches one character and the group is the span,
    so that spans may overlap.
    """

    name: str
    pattern: str
    check: object
    score: float
    words: str
    base: bool = True
    group: int = 0


# A match may only start where a run of its first characters starts or where the
# last match ended. That finds the same matches and keeps long runs linear.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", None, 0.9, "e-?mail|contact|write|@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.6,
         "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn_card, 0.8,
         "card|visa|mastercard|credit|payment|carte|karte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.7,
         "phone|tel|call|mobile|fax|handy"),
    Kind("iban", _iban_pattern(), _iban, 0.8, "iban|account|bank|konto|compte|cuenta", base=False,
         group=1),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         None, 0.3, "ssn|social security", base=False),
)


def _gather(items: Column, kind: str,
            step: Callable[[Column, Column], tuple[Column, Column]], origin: int = 0) -> Column:
    """What ``step`` adds for each item in turn, as one array of structs ``kind``.

    ``step`` gets the position reached in the text and an item, and gives the new
    position and an array of additions; the first position is ``origin``. Adding to an array copies it, so additions
    are gathered in blocks and the time stays in proportion to the items.
    """
    none = F.array().cast(f"array<struct<{kind}>>")

    def add(block: Column, item: Column) -> Column:
        at, new = step(block["at"], item)
        return F.struct(at.alias("at"), F.concat(block["new"], new.cast(f"array<struct<{kind}>>"))
                        .alias("new"))

    def in_blocks(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)),
            F.array(F.struct(F.lit(origin).alias("at"), none.alias("new"))),
            lambda blocks, first: F.concat(blocks, F.array(F.aggregate(
                F.slice(items, first, BLOCK),
                F.struct(F.element_at(blocks, -1)["at"].alias("at"), none.alias("new")), add))),
            lambda blocks: F.flatten(F.transform(blocks, lambda block: block["new"])))

    # The items are computed once, as the one element of an array, and not for each block.
    return F.transform(F.array(items), in_blocks)[0]


def _pages(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def _cut(pages: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, without a walk through all that stands before."""
    first, last = (F.floor(at / PAGE).cast("int") for at in (start, end))
    return F.substring(F.array_join(F.slice(pages, first + 1, last - first + 1), ""),
                       start % PAGE + 1, end - start)


def _spread(spans: Column, kind: str, back: bool) -> Column:
    """Spans with context lend it to the next ones, or to those before them.

    So one heading serves a whole list. The result of ``back`` is in reverse order.
    """
    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = at - span["end"] if back else span["start"] - at
        near = span["near"] | (gap <= CONTEXT)
        return (F.when(near, span["start" if back else "end"]).otherwise(at),
                F.array(F.struct(span["start"], span["end"], near)))

    return _gather(F.reverse(spans) if back else spans, kind, step, FAR if back else -FAR)


def _spans(text: str, pages: Column, order: int, kind: Kind) -> Column:
    """Array of the kind's spans: ``start, kind, end, score``, zero-based in code points.

    The text between matches gives each match its place.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    parts = F.arrays_zip(matches.alias("m"), F.split(text, kind.pattern, -1).alias("before"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["before"])
        end = start + F.length(part["m"])
        valid = F.lit(True) if kind.check is None else kind.check(part["m"])
        return (start + 1 if kind.group else end,
                F.when(valid, F.array(F.struct(start, end))).otherwise(F.array()))

    def with_context(span: Column) -> Column:
        start, end = span["start"], span["end"]
        around = F.concat_ws(" ", _cut(pages, F.greatest(start - CONTEXT, F.lit(0)), start),
                             _cut(pages, end, end + CONTEXT))
        return F.struct(start.alias("start"), end.alias("end"),
                        around.rlike(rf"(?i)\b(?:{kind.words})\b").alias("near"))

    def scored(span: Column) -> Column:
        score = F.when(span["near"], F.lit(min(1.0, kind.score + 0.3))).otherwise(
            F.lit(kind.score))
        return F.struct(span["start"].alias("start"), F.lit(order).alias("kind"),
                        span["end"].alias("end"), score.alias("score"))

    found = _gather(F.filter(parts, lambda p: p["m"].isNotNull()), "start:int,end:int", place)
    found = F.transform(found, with_context)
    for back in (False, True):
        found = _spread(found, "start:int,end:int,near:boolean", back)
    found = F.transform(found, scored)
    if not kind.base:
        found = F.filter(found, lambda span: span["score"] >= LEAST_SCORE)
    return F.when(F.col(text).rlike(kind.pattern), found).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>"))


def personal_data(text: str) -> Column:
    """All spans of the column ``text`` by start, then in the order of ``KINDS``.

    Null reads as empty. Spans may overlap.
    """
    return F.transform(F.array(_pages(text)), lambda pages: F.array_sort(F.concat(
        *[_spans(text, pages, i, kind) for i, kind in enumerate(KINDS)])))[0]


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and all spans of the personal data in every document."""
    found = documents(spark, folder).select("doc_id", personal_data("text").alias("found"))
    base = [i for i, kind in enumerate(KINDS) if kind.base]

    def count(order: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == order)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{KINDS[i].name}") for i in base],
        F.sha2(_written(F.filter("found", lambda s: s["kind"] < len(base))), 256)
        .alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"))


def redact(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first.
    """
    names = F.array(*[F.lit(f"[{kind.name.upper()}]") for kind in KINDS])

    def uncovered(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("from"), span["start"].alias("to"), span["kind"].alias("kind"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(gap)).otherwise(
            F.array())

    def joined(pages: Column) -> Column:
        gaps = _gather(F.col(spans), "from:int,to:int,kind:int", uncovered)
        rest = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(F.transform(gaps, lambda gap: F.concat(
            _cut(pages, gap["from"], gap["to"]), names[gap["kind"]])), ""),
            _cut(pages, rest, F.length(text)))

    return F.transform(F.array(_pages(text)), joined)[0]


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced in ``text``, and ``n_chars``, if there, to match."""
    spans = free_name(docs, "spans")
    found = docs.withColumn(spans, F.when(F.col("text").isNotNull(), personal_data("text")))
    some = F.size(spans) > 0
    clean = found.withColumn("text", F.when(some, redact("text", spans)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(some, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return clean.drop(spans)
