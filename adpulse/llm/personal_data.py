"""Personal data in texts: regular expressions propose spans, checks confirm them, context adjusts their score.

Everything is built from Spark's own column functions.  A span is found with the same
pattern twice: the matches themselves and the text between them, whose lengths give
each match's place.  The patterns are possessive and start only where a match can
start, so texts of any length are scanned in linear time and without deep recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
ACCEPTED_SCORE = 0.6
_LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is text that every match contains, ``score`` what a confirmed match is
    worth, ``words`` the context that adds 0.3.  Kinds with ``certain`` keep every
    confirmed match, others need ``ACCEPTED_SCORE``.
    """

    name: str
    pattern: str
    words: str
    score: float
    certain: bool = False
    hint: str = ""


#: Characters of an account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are, so that a word after one stays outside.

    Numbers of other countries may have any length.
    """
    def grouped(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    forms = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{grouped(length)}" for length, countries in ACCOUNT_LENGTHS.items()]
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|kontakt|correo", 0.7, True, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|host|server|address|login", 0.6, True, "."),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+", "card|visa|mastercard|karte|carte|tarjeta", 0.7, True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|tel|call|mobile|fax|whatsapp", 0.6, True, "+"),
    Kind("iban", _account_pattern(),
         "iban|account|bank|konto|compte|cuenta", 0.7),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "ssn|social security|tax id", 0.4),
]
BLOCK = 256


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(values: Column, combine) -> Column:
    """For each number all earlier ones combined, 0 for the first.

    Spark copies an aggregate's state at every step, so no list is built up in one:
    each place combines the totals of whole blocks and the rest of its own block.
    """
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), combine)

    def places(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), (F.size(v) / BLOCK).cast("int"))
        totals = F.transform(blocks, lambda j: fold(F.slice(v, j * BLOCK + 1, F.lit(BLOCK))))
        return _let(totals, lambda t: F.transform(v, lambda _, i: combine(
            fold(F.slice(t, F.lit(1), (i / BLOCK).cast("int"))), fold(F.slice(v, i - i % BLOCK + 1, i % BLOCK)))))

    return _let(values, places)


def _located(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``value`` of all matches, left to right."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"))

    def placed(found: Column) -> Column:
        sizes = F.transform(found, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        return F.zip_with(found, _before(sizes, lambda x, y: x + y), span)

    # The text after the last match comes without a value.
    return F.filter(_let(parts, placed), lambda s: s["value"].isNotNull())


def _cut(start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of the text, from its column ``wide``.

    With four bytes a character, no part needs counting from the start of the text.
    Decoding drops one byte order mark in front, so it is given one beside the part's own.
    """
    mark = F.lit(bytearray(b"\x00\x00\xfe\xff"))
    return F.decode(F.concat(mark, F.substring("wide", start * 4 + 1, (end - start) * 4)), "UTF-32")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Luhn check of a string of at most 19 digits."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """The ISO 7064 mod-97 check of an account number: country and check digits last, letters as 10 to 35."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        def small(part: Column) -> Column:
            number = F.regexp_replace(part, "^0+", "")
            return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))
        return F.forall(F.split(value, "[.]"), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97(value)
    return F.lit(True)


def _found(text: Column, kind: Kind, order: int) -> Column:
    spans = F.filter(_located(text, kind.pattern), lambda s: _confirmed(kind.name, s["value"]))

    def scored(span: Column) -> Column:
        near = F.concat_ws(" ", _cut(F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]),
                           _cut(span["end"], span["end"] + CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.words})"), 0.3).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))

    spans = F.transform(spans, scored)
    if not kind.certain:
        spans = F.filter(spans, lambda s: s["score"] >= ACCEPTED_SCORE)
    possible = text.rlike(kind.pattern)
    if kind.hint:
        possible = text.contains(kind.hint) & possible
    return F.when(possible, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>"))


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``text`` (NULL as empty), ``wide`` (the text in UTF-32) and ``spans``.

    Spans are sorted by start, then by kind as listed.  A span has ``start``, ``end``, ``kind`` and ``score``.  Spans of different kinds may overlap.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("wide", F.encode("text", "UTF-32"))
    per_kind = [_found(F.col("text"), kind, i) for i, kind in enumerate(KINDS)]
    return rows.withColumn("spans", F.array_sort(F.concat(*per_kind)))


def of_kinds(spans: Column, names: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(names))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts per certain kind, a digest of their spans, and all spans as text.

    NULL and empty texts have no spans; repeated rows are reported alike.
    """
    certain = [k.name for k in KINDS if k.certain]
    counts = [F.size(of_kinds(F.col("spans"), [n])).cast("long").alias(f"n_{n}") for n in certain]
    base = of_kinds(F.col("spans"), certain)
    return find(docs, text_col).select(F.col(f"row.`{id_col}`"), *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                                       listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind, as in ``<EMAIL>``; other columns unchanged.

    Overlapping spans are replaced together, named after the first.  NULL texts stay NULL.
    """
    found = find(docs, text_col)
    before = _before(F.transform("spans", lambda s: s["end"]), lambda x, y: F.greatest(x, y))
    first = F.filter(F.zip_with("spans", before, lambda s, end: F.struct(end.alias("after"), s["start"].alias("start"), s["kind"].alias("kind"))),
                     lambda s: s["start"] >= s["after"])
    parts = F.transform(first, lambda s: F.concat(_cut(s["after"], s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
    tail = _cut(F.array_max(F.transform("spans", lambda s: s["end"])), F.length("text"))
    clean = F.when(F.size("spans") == 0, F.col(f"row.`{text_col}`")).otherwise(F.concat(F.array_join(parts, ""), tail))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
