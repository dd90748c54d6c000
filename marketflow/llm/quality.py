"""Quality rules: how far a document's character and word mix lies from its language's.

Every document gets two histograms: characters by class, and a list of common
words.  The same histograms of reviewed text are a language's reference; they are
fixed, so a verdict depends on the document alone and common junk can't pass for a
language.  A document is rejected when it is unlike *every* reference, measured by
the Jensen-Shannon distance, and long enough for its histogram to mean something.
Plain repetition and length rules come first.

All steps are built-in column expressions; texts are read once and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.stages import split_words, store
from marketflow.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "with",
    "der", "die", "und", "das", "den", "nicht", "von", "mit", "dem", "ein",
    "le", "les", "et", "des", "est", "pour", "dans", "une", "du", "au",
    "de", "la", "que", "el", "en", "los", "y", "se", "las", "por",
)

# Character classes, in the order in which they are taken out of a text.
CHARACTER_CLASSES = (
    ("lower", "[a-z]+"),
    ("upper", "[A-Z]+"),
    ("digit", "[0-9]+"),
    ("sentence", r"[.,;:!?'\"()\-]+"),
    ("symbol", r"[#*$%&|<>]+"),
    ("other_ascii", r"[\x00-\x7F]+"),
)

# Mix of 3,409 reviewed documents in four languages, in parts per 100,000: characters by
# class, the rest last, then the common words, all other words last.
REFERENCE_PARTS = {
    "en": (
        (95424, 1658, 68, 2843, 0, 3, 4),
        (5526, 2863, 2320, 1685, 1173, 1375, 1054, 919, 773, 578, 0, 0, 0, 0, 0, 0, 0, 2, 0, 0,
         1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 1, 0, 0, 292, 0, 0, 0, 0, 0, 81433)),
    "fr": (
        (84923, 1244, 95, 2860, 0, 5, 10873),
        (15, 8, 7, 3, 5, 3, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 2207, 1396, 1691, 1185,
         619, 636, 512, 718, 789, 436, 5514, 3004, 655, 0, 1130, 0, 0, 0, 0, 0, 79461)),
    "de": (
        (91415, 1450, 51, 2577, 0, 2, 4505),
        (8, 4, 1, 1, 1667, 1, 2, 0, 0, 0, 5466, 2874, 2298, 961, 1433, 459, 1156, 803, 468, 452,
         0, 0, 1, 666, 0, 0, 0, 0, 0, 213, 4, 1, 1, 0, 353, 0, 0, 0, 1, 0, 80702)),
    "es": (
        (86399, 1428, 96, 2742, 0, 2, 9333),
        (19, 5, 2, 6, 1, 3, 4, 3, 5, 2, 3, 0, 4, 0, 2, 0, 1, 3, 0, 0, 1, 0, 0, 1, 0, 1, 0, 1, 1,
         0, 5514, 2883, 2221, 1655, 1420, 1050, 1143, 901, 863, 675, 81609)),
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances run from 0 (same mix) to 1 (nothing in common)."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_character_distance: float = 0.33
    min_characters: int = 200
    max_word_distance: float = 0.28
    min_histogram_words: int = 100


def _repeat_words(windows: str) -> Column:
    """Words covered by three-word windows found at least twice in the text.

    ``windows`` holds the sorted windows, each with its hash ``h`` and its position ``i``: equal
    windows are neighbours.  A repeated window adds the words that the one before
    it has not covered.
    """
    repeated = F.expr(f"filter({windows}, (x, i) -> x.h = get({windows}, i + 1).h"
                      f" or x.h = get({windows}, i - 1).h)")
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-9).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"),
                              i.alias("last")))["n"]


def measure(docs: DataFrame, common_words: Sequence[str] = COMMON_WORDS) -> DataFrame:
    """Add one column, ``measured``, with each document's counts and both histograms.

    Null, empty and blank texts measure zero everywhere.
    """
    names = [f"_q{i}" for i in range(4)]
    assert not set(names) & set(docs.columns), "columns _q0 to _q3 are used here"
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                     lambda x: F.trim(x, F.lit(" \t\x0b\f\r")) != "")
    step = docs.withColumn("_q0", split_words(F.col("text")))
    step = step.withColumns({
        "_q1": F.transform("_q0", lambda w: F.xxhash64(w)),
        "_q2": F.filter("_q0", lambda w: F.lower(w).isin(*common_words)),
        "_q3": F.array_join("_q0", ""),
    })
    # A window's hash is made of its words' hashes.
    step = step.withColumn("_q1", F.expr(
        "sort_array(transform(slice(_q1, 1, greatest(size(_q1) - 2, 0)), (x, i) -> "
        "named_struct('h', xxhash64(x, get(_q1, i + 1), get(_q1, i + 2)), 'i', i)))"))
    rest, left = F.col("_q3"), []
    for _, pattern in CHARACTER_CLASSES:
        rest = F.regexp_replace(rest, pattern, "")
        left.append(rest)
    # Each class is what its pattern took away; the last class is what stays.
    step = step.withColumn("_q3", F.struct(
        F.char_length("_q3").alias("n"), F.array(*[F.char_length(x) for x in left]).alias("left")))
    common = F.transform("_q2", lambda w: F.lower(w))
    characters = [F.col("_q3.n") - F.col("_q3.left")[0]]
    characters += [F.col("_q3.left")[i - 1] - F.col("_q3.left")[i]
                   for i in range(1, len(CHARACTER_CLASSES))]
    characters.append(F.col("_q3.left")[len(CHARACTER_CLASSES) - 1])
    step = step.withColumn("_q2", common)
    words = [F.size("_q2") - F.size(F.array_remove("_q2", w)) for w in common_words]
    measured = F.struct(
        F.size("_q0").cast("long").alias("n_words"),
        F.col("_q3.n").cast("long").alias("word_chars"),
        characters[4].cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words("_q1").alias("n_repeat_words"),
        F.array(*characters).cast("array<double>").alias("characters"),
        F.array(*words).cast("array<double>").alias("words"))
    return step.withColumn("measured", measured).drop(*names)


def _as_shares(parts: Sequence[int]) -> list[float]:
    return [x / sum(parts) for x in parts]


# The two histograms of each language, as shares.
REFERENCES = {lang: (_as_shares(characters), _as_shares(words))
              for lang, (characters, words) in REFERENCE_PARTS.items()}


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda x: F.try_divide(x, total))


def _distance(shares: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2) between two histograms of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    parts = F.zip_with(shares, F.array(*map(F.lit, reference)),
                       lambda p, q: part(p, q) + part(q, p))
    total = F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(measured: DataFrame,
          references: Mapping[str, tuple[Sequence[float], Sequence[float]]] = REFERENCES,
          rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``base_failed``, both distances to the nearest reference, and ``kept``.

    A distance is null, and rejects nothing, when the text is too short for it
    or ``lang`` names a language without a reference.  Texts of no named
    language are compared with all references.
    """
    m = F.col("measured")
    known = F.coalesce(F.trim("lang"), F.lit("")).isin("", *references)
    words = F.concat(m["words"], F.array(
        m["n_words"] - F.aggregate(m["words"], F.lit(0.0), lambda s, x: s + x)))
    nearest = {
        "character_distance": (m["characters"], m["word_chars"], rules.min_characters, 0),
        "word_distance": (words, m["n_words"], rules.min_histogram_words, 1)}
    columns = {}
    for name, (counts, total, least, k) in nearest.items():
        shares = _shares(counts, total)
        found = F.array_min(F.array(*[_distance(shares, r[k]) for r in references.values()]))
        columns[name] = F.when(known & (total >= max(least, 1)), found)
    base_failed = ((m["n_words"] < rules.min_words)
                   | (m["n_repeat_words"] > rules.max_repeat_share * m["n_words"]))
    far = ((F.col("character_distance") > rules.max_character_distance)
           | (F.col("word_distance") > rules.max_word_distance))
    return (measured.withColumns(columns).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))))


def judged_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure all documents once and judge each one by itself."""
    return judge(store(measure(docs), "quality"), rules=rules)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and the verdict for every document of the table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge(store(measure(docs).drop("text"), "quality"))
    counts = [F.col(f"measured.{c}") for c in
              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "character_distance",
                         "word_distance", "kept")
