"""Find and mask personal data with built-in Spark functions only.

Patterns propose spans, checks such as Luhn and mod 97 confirm them, and words shortly before a
span raise its score. E-mail addresses, IP addresses, card numbers and international telephone
numbers need no such words; weaker patterns are kept only with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.tables import read_table


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _octets_in_range(hit: Column) -> Column:
    return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _card_number(hit: Column) -> Column:
    digits = _digits(hit)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(10, 15)


def _phone_length_at_home(hit: Column) -> Column:
    return F.length(_digits(hit)).between(8, 12)


def _mod_97(hit: Column) -> Column:
    """The ISO 7064 check of an account number: country and check digits go last, A counts 10 to Z 35."""
    compact = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Spans need a score of at least ``LEAST_SCORE``."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None


LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
BLOCK = 256
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, hit: string, score: double>>"

# Matches begin where a run of their characters begins or the last match ended, and repetitions are
# possessive: long runs are read once and need no stack.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets_in_range),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", _card_number),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", _mod_97, 0.8, r"(?i)iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"(?i)\bssn\b|social security"),
    Kind("local_phone", r"(?<![0-9+./-])(?<![0-9+][\x20])0[0-9]{1,4}[\x20/-][0-9]{2,4}(?:[\x20-]?[0-9]{2,4}){1,3}+(?![0-9-])",
         _phone_length_at_home, 0.3, r"(?i)\bphone|\btel\b|\bcall\b|mobile|telefon|t\u00e9l\u00e9phone|tel\u00e9fono|m\u00f3vil"),
    Kind("birth_date", r"(?<![0-9./-])[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}(?![0-9./-])", lambda hit: F.lit(True), 0.3,
         r"(?i)\bborn\b|birth|geboren|\bn\u00e9e?\b|naissance|nacid[oa]|nacimiento"),
]


def _fold(items: Column, block: Callable[[Column, Column], Column]) -> Column:
    """``block`` applied to runs of ``BLOCK`` items with the result for the run before, or NULL; all results in an array.

    Growing an array copies it each time, so a long fold is cut into runs, which keeps its time near the number of items.
    """
    def runs(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.ceil(F.size(all_items) / BLOCK).cast("int") - 1)
        first = block(F.slice(all_items, 1, BLOCK), F.lit(0))
        rest = F.slice(numbers, 2, F.size(numbers))
        return F.aggregate(rest, F.array(first), lambda done, i: F.array_append(
            done, block(F.slice(all_items, i * BLOCK + 1, BLOCK), F.element_at(done, -1).at)))

    return F.transform(F.array(items), runs)[0]  # as an argument, the items are worked out once


def _spans(text: Column, hits: Column, kind: Kind, rank: int) -> Column:
    """The kept spans of one kind, in order. The text between two matches gives their places and their context."""
    gaps = F.split(text, kind.pattern, -1)
    shape = f"struct<at: int, spans: {_SPANS}>"

    def step(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.gap)
        end = start + F.length(pair.hit)
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(F.right(pair.gap, F.lit(CONTEXT_CHARS)).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        pair.hit.alias("hit"), score.alias("score"))
        return F.struct(end.alias("at"), F.array_append(done.spans, span).alias("spans")).cast(shape)

    def block(pairs: Column, at: Column) -> Column:
        return F.aggregate(pairs, F.struct(at.alias("at"), F.array().alias("spans")).cast(shape), step)

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    found = F.flatten(F.transform(_fold(pairs, block), lambda done: done.spans))
    return F.when(F.size(hits) > 0, F.filter(found, lambda span: kind.valid(span.hit) & (span.score >= LEAST_SCORE))).otherwise(
        F.array().cast(_SPANS))


def find_private_data(documents: DataFrame, name: str = "private") -> DataFrame:
    """Add an array of spans of ``text``: start, rank of the kind, end (exclusive), kind, matched text and score.

    Places count code points. Spans are ordered by start, then by kind in the order of ``KINDS``; spans
    of different kinds may overlap. A NULL text has none. A column called ``name`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = documents.withColumn(name, F.struct(
        *(F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS)))
    spans = F.concat(*(_spans(text, F.col(name)[k.name], k, rank) for rank, k in enumerate(KINDS)))
    # Exploding an array of one keeps later filters from repeating the search.
    return hits.withColumn(name, F.explode(F.array(F.array_sort(spans))))


def mask_private_data(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    Of overlapping spans, the first gives the name and the rest of the later one goes too. Texts without
    personal data, and NULL texts, stay as they are.
    """
    found = find_private_data(documents.select(F.struct("*").alias("document"), "text"), "found")
    text = F.col("text")

    shape = "struct<at: int, parts: array<string>>"

    def block(spans: Column, at: Column) -> Column:
        # The run's own piece of text, so that no place is counted from the start of a long text again and again.
        end = F.greatest(at, F.array_max(F.transform(spans, lambda span: span.end)))
        return F.transform(F.array(F.substring(text, at + 1, end - at)), lambda piece: F.aggregate(
            spans, F.struct(at.alias("at"), F.array().alias("parts")).cast(shape), lambda done, span: _masked(piece, at, done, span).cast(shape)))[0]

    def _masked(piece: Column, first: Column, done: Column, span: Column) -> Column:
        between = F.substring(piece, done.at - first + 1, F.greatest(span.start - done.at, F.lit(0)))
        mark = F.when(span.start >= done.at, F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.array_append(done.parts, F.concat(between, mark)).alias("parts"))

    masked = F.transform(F.array(_fold(F.col("found"), block)), lambda runs: F.concat(
        F.array_join(F.flatten(F.transform(runs, lambda done: done.parts)), ""),
        F.substring(text, F.element_at(runs, -1).at + 1, F.length(text))))[0]
    text_after = F.when(F.size("found") > 0, masked).otherwise(text)
    return found.select(*((text_after if c == "text" else F.col("document")[c]).alias(c) for c in documents.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of spans of the four plain kinds, their digest, and all spans."""
    found = find_private_data(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = [k.name for k in KINDS[:4]]

    def count(kind: str) -> Column:
        return F.size(F.filter("private", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = _listed(F.filter("private", lambda s: s.kind.isin(plain)))
    return found.select("doc_id", *map(count, plain), F.sha2(base, 256).alias("base_sha256"),
                        _listed(F.col("private")).alias("spans"))
