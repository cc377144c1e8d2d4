"""Personal data in texts: patterns propose spans, checksums confirm them, words before them adjust the score.

All matching is done by Spark expressions. Where a pattern is searched from
many places of one long run of characters, look-behinds and possessive
quantifiers keep it from trying the same run again and again; they do not
change what is found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
#: Spans of kinds without a proof of their own need this score.
LEAST_SCORE = 0.5


#: Characters of an IBAN and the countries that use so many.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """IBANs in one piece or in groups of four; the country fixes the length, so that a word behind one is no part of it."""
    def rest(size: int) -> str:
        groups, last = divmod(size - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    sizes = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(size)}" for size, countries in IBAN_SIZES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{sizes})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, a text every match needs, score alone, and the words that add to it."""

    name: str
    pattern: str
    score: float
    context: str
    needs: str = ""
    certain: bool = True


#: In the order in which spans that start together are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", 0.6, r"\bip\b|address|host|server", "."),
    # a whole run of 12 to 19 digits with single blanks or hyphens in between
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "tel|phone|call|mobile|fax", "+"),
    Kind("iban", iban_pattern(), 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"social|\bssn\b|insurance", "-", certain=False),
)
BASE = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(value: Column) -> Column:
    """Remainder of an IBAN's number by 97: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    return F.aggregate(F.array_remove(moved, ""), F.lit(0), lambda acc, c: F.when(
        c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97))


def _valid(kind: Kind, value: Column) -> Column:
    """Whether a match passes the kind's own check."""
    count = F.length(_digits(value))
    return {
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": count.between(12, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": count.between(9, 15),
        "iban": mod97(value) == 1,
    }.get(kind.name, F.lit(True))


_SPAN = "array<struct<start:int,rank:int,end:int,score:double>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often its lambdas read it."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """The sums of a filled array of integers up to each of its places.

    Places are cut into about as many stretches as a stretch has places. The
    sum up to a place is that of the stretches before it and that of its own
    stretch so far, so the time doesn't grow with the square of the length.
    """
    def total(x: Column, start: Column, length: Column) -> Column:
        return F.aggregate(F.slice(x, start.cast("int"), length.cast("int")), F.lit(0), lambda acc, n: acc + n)

    def places(x: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(x)))
        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / width)), lambda b: total(x, b * width + 1, width))
        before = _once(stretches, lambda sums: F.transform(sums, lambda _, b: total(sums, F.lit(1), b)))
        return _once(before, lambda sums: F.transform(x, lambda _, i: F.get(sums, F.floor(i / width).cast("int")) + total(
            x, F.floor(i / width) * width + 1, i % width + 1)))

    return _once(numbers, places)


def _placed(kind: Kind, rank: int, between: str, hits: str) -> Column:
    """Spans of the valid matches, from the matches and the pieces of text between them."""
    sizes = F.transform(F.col(hits), lambda hit, i: F.length(F.get(F.col(between), i)) + F.length(hit))
    ends = running_sums(sizes)
    found = F.filter(F.transform(F.arrays_zip(ends.alias("end"), F.col(hits).alias("hit")), lambda s, i: F.struct(
        (s["end"] - F.length(s["hit"])).alias("start"), s["end"].alias("end"), s["hit"].alias("hit"),
        F.right(F.get(F.col(between), i), F.lit(CONTEXT_CHARS)).alias("before"))), lambda s: _valid(kind, s["hit"]))
    scored = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.when(F.lower(s["before"]).rlike(kind.context), F.least(F.lit(kind.score + 0.3), F.lit(1.0))).otherwise(F.lit(kind.score)).alias("score")))
    if not kind.certain:
        scored = F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(F.size(hits) > 0, scored.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id and ``found``, its spans (kind, start, end, score) in order.

    Places count code points and the end is exclusive. A null text has no spans.
    Spans of different kinds may overlap.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hits = read.select("doc_id", "text", *[
        F.when(F.contains("text", F.lit(k.needs)), F.regexp_extract_all("text", F.lit(k.pattern), 0)).otherwise(
            F.array().cast("array<string>")).alias(f"{k.name}_hits") for k in KINDS])
    split = hits.select("doc_id", *[f"{k.name}_hits" for k in KINDS], *[
        F.when(F.size(f"{k.name}_hits") > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_between") for k in KINDS])
    spans = split.select("doc_id", F.array_sort(F.concat(*[
        _placed(k, i, f"{k.name}_between", f"{k.name}_hits") for i, k in enumerate(KINDS)])).alias("spans"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return spans.select("doc_id", F.transform("spans", lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"))).alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
