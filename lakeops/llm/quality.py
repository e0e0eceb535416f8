"""Quality rules for documents: a table of thresholds over measures of the text.

The measures and the rules are built-in Spark expressions in one projection, so the work
needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.words import SPACE, WORD
from lakeops.tables import read_table

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to",
    "was", "with",
    "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von",
    "zu",
    "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y",
]

# The languages these words cover, as codes in the column ``lang``; a region may follow, as in en-GB.
STOP_WORD_LANGUAGES = ["en", "fr", "de", "es"]

# measure, smallest value kept, largest value kept (None: no bound)
RULES = [
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
    ("letter_word_share", 0.6, None),
]


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Each window's hash is sorted together with its place. Equal windows are then always
    neighbours, which takes n log n steps for any text.
    """
    found = F.struct(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))).alias("sorted"))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.hash == y.hash, F.lit(False))

    starts = F.transform(F.array(found), lambda s: F.sort_array(F.transform(
        F.filter(s.sorted, lambda x, i: same(x, F.get(s.sorted, i - 1)) | same(x, F.get(s.sorted, i + 1))),
        lambda x: x.place)))[0]
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, at: F.struct((at + 3).alias("end"), (acc.n + at + 3 - F.greatest(at, acc.end)).alias("n")),
        lambda acc: acc.n)


def measure(documents: DataFrame) -> DataFrame:
    """Add ``quality``, a struct of the counts and ratios of the column ``text``.

    A NULL text has no words. A column of that name is replaced; other columns stay. ``has_stop_words`` tells whether
    the column ``lang`` names a language with a list of stop words; it is false where the language isn't known.
    """
    listed = F.lit(False)
    if "lang" in documents.columns:
        listed = F.coalesce(F.lower("lang").rlike(f"^(?:{'|'.join(STOP_WORD_LANGUAGES)})(?:[-_]|$)"), F.lit(False))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    split = documents.withColumn("quality", F.struct(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")))
    words = F.col("quality.words")
    windows = F.when(F.size(words) > 2, F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<long>"))
    hashed = split.withColumn("quality", F.struct("quality.*", windows.alias("windows")))
    counted = hashed.withColumn("quality", F.struct(
        listed.alias("has_stop_words"),
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("quality.lines").cast("long").alias("n_lines"),
        (F.size("quality.lines") - F.size(F.array_distinct("quality.lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(words, F.col("quality.windows")).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]*\p{L}")).alias("n_letter_words")))
    q = F.col("quality")
    n = F.greatest(q.n_words, F.lit(1))
    ratios = F.struct(
        "quality.*", (q.word_chars / n).alias("mean_word_chars"), (q.n_symbols / n).alias("symbols_per_word"),
        (q.n_stop_words / n).alias("stop_word_share"), (q.n_letter_words / n).alias("letter_word_share"),
        (q.n_dup_lines / F.greatest(q.n_lines, F.lit(1))).alias("repeated_line_share"))
    # Exploding an array of one keeps later filters above the measures, which they would else repeat.
    return counted.withColumn("quality", F.explode(F.array(ratios)))


def too_short_or_repetitive(quality: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (quality.n_words < 50) | (100 * quality.n_repeat_words > 50 * quality.n_words)


def passes(quality: Column, rules: list[tuple[str, float | None, float | None]] | None = None) -> Column:
    """Compile a rule table to one condition over the measures.

    A rule on the share of stop words holds only for documents in a language that has a list of them.
    """
    kept = ~too_short_or_repetitive(quality)
    for name, least, most in RULES if rules is None else rules:
        exempt = ~quality.has_stop_words if name == "stop_word_share" else F.lit(False)
        if least is not None:
            kept = kept & (exempt | (quality[name] >= least))
        if most is not None:
            kept = kept & (exempt | (quality[name] <= most))
    return kept


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    whole = documents.select(F.struct("*").alias("document"), *(c for c in documents.columns if c in ("text", "lang")))
    return measure(whole).where(passes(F.col("quality"))).select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and verdict."""
    q = F.col("quality")
    measured = measure(read_table(spark, root, "documents"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select("doc_id", *(q[name].alias(name) for name in names),
                           too_short_or_repetitive(q).alias("base_failed"), passes(q).alias("kept"),
                           *(q[name].alias(name) for name, _, _ in RULES))
