"""Quality rules: documents whose characters or words are unlike their language.

A document's share of character classes, and of the most common words of its
language, are compared with those of all documents in that language by the
Jensen-Shannon distance. Prose stays close to the reference whatever it is
about; tables, symbol noise, shouting and word lists do not. Short texts have
no stable shares, so each comparison needs a minimum length.

Besides, very short and very repetitive documents fail outright.

Only DataFrame functions are used, so everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import written_table
from aerolith.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most common words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that for it as was with be by on are this or at from an not".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par sur pas au avec ce il".split(),
}
# Farthest a document may lie from its language (0: equal, 1: nothing in common):
# by its characters alone, and in the mean of both comparisons. Each comparison
# counts from a minimum length.
MAX_CHARACTER_DISTANCE = 0.32
MAX_MEAN_DISTANCE = 0.24
MIN_CHARACTERS = 100
MIN_COMPARED_WORDS = 60
CLASSES = ["lower", "upper", "digit", "mark", "symbol"]


def _count_removed(before: Column, after: Column) -> Column:
    return F.length(before) - F.length(after)


def _repeated_words(words: Column, window: int) -> Column:
    """Words that lie in a window of ``window`` words found more than once.

    Windows are compared by hash. Only texts in which some hash repeats go on
    to the second step, which finds where the repeated windows lie.
    """
    last = F.greatest(F.size(words) - (window - 1), F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, window)))
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"))
    before = F.concat(F.array(none), placed)
    after = F.concat(F.slice(placed, 2, F.size(placed)), F.array(none))
    trios = F.arrays_zip(before.alias("b"), placed.alias("p"), after.alias("a"))
    starts = F.array_sort(F.transform(
        F.filter(trios, lambda t: (t["b"]["h"] == t["p"]["h"]) | (t["a"]["h"] == t["p"]["h"])),
        lambda t: t["p"]["i"]))
    # Each start covers the window's words up to the next start.
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("end")),
                          lambda s, i: F.struct(
                              (s["n"] + F.least(F.lit(window), i - s["end"])).alias("n"),
                              i.alias("end")), lambda s: s["n"])
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when((last >= 2) & repeats, covered).otherwise(0)


def _shares(counts: list[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.when(total > 0, F.array(*[c / total for c in counts]))


def profile(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
            lang: str = "lang") -> DataFrame:
    """Counts and shares of each document; a NULL text has none.

    ``doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_chars, characters, words``; the last two are the shares of the character
    classes and of the language's common words (NULL if there is nothing to count).
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(lang, F.lit("")).alias("lang"),
                        F.coalesce(text, F.lit("")).alias("t"))
    cut = given.select(
        "doc_id", "lang", "t", F.filter(F.split("t", BLANKS), lambda w: w != "").alias("w"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace("t", r"\p{Ll}+", "").alias("rest"))
    no_upper = F.regexp_replace("rest", r"\p{Lu}+", "")
    no_digit = F.regexp_replace(no_upper, r"\p{N}+", "")
    no_mark = F.regexp_replace(no_digit, r"[.,;:!?'\"()\-]+", "")
    no_symbol = F.regexp_replace(no_mark, r"[^\p{L}\s]+", "")
    all_common = sorted({w for words in COMMON_WORDS.values() for w in words})
    common = F.filter(F.transform("w", lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?")))),
                      lambda w: w.isin(all_common))
    counted = cut.select(
        "doc_id", "lang", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("rest", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("w"), WINDOW_WORDS).cast("long").alias("n_repeat_words"),
        F.length("t").alias("n_chars"), common.alias("common"),
        _shares([_count_removed("t", "rest"), _count_removed("rest", no_upper),
                 _count_removed(no_upper, no_digit), _count_removed(no_digit, no_mark),
                 _count_removed(no_mark, no_symbol)]).alias("characters"))
    listed = F.create_map(*[x for code, words in COMMON_WORDS.items()
                            for x in (F.lit(code), F.array(*map(F.lit, words)))])
    counts = F.transform(F.coalesce(F.try_element_at(listed, "lang"), F.array().cast("array<string>")),
                         lambda word: F.size(F.filter("common", lambda w: w == word)))
    known = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    shares = F.transform(F.concat(counts, F.array(F.col("n_words").cast("int") - known)),
                         lambda c: c / F.col("n_words"))
    return counted.withColumn("words", F.when(F.col("n_words") > 0, shares)).drop("common")


def language_references(profiles: DataFrame) -> DataFrame:
    """Mean shares over all documents of each language that are long enough."""
    bins = max(map(len, COMMON_WORDS.values())) + 1
    long_text = profiles.filter((F.col("n_chars") >= MIN_CHARACTERS)
                                & (F.col("n_words") >= MIN_COMPARED_WORDS))
    means = [F.avg(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(len(CLASSES))]
    means += [F.avg(F.get("words", F.lit(i))).alias(f"w{i}") for i in range(bins)]
    return long_text.groupBy("lang").agg(*means).select(
        "lang", F.array(*[f"c{i}" for i in range(len(CLASSES))]).alias("usual_characters"),
        F.array(*[f"w{i}" for i in range(bins)]).alias("usual_words"))


def jensen_shannon(p: str, q: str) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares.

    Bins that one of the arrays lacks count as zero; NULL if an array is NULL.
    """
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    zero = F.lit(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(F.coalesce(a, zero), F.coalesce(b, zero))
                       + part(F.coalesce(b, zero), F.coalesce(a, zero)))
    return F.sqrt(F.greatest(zero, F.aggregate(terms, zero, lambda a, b: a + b) / 2))


def judge(docs: DataFrame, text: str = "text", id_col: str = "doc_id", lang: str = "lang") -> DataFrame:
    """One row per document: counts, distances, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words lie in
    repeated windows of eight words. ``kept``: not so, and the document is as
    near to its language as the limits ask. A document without a language is
    compared with all others that have none; where a language has no list of
    common words, only characters are compared.
    """
    profiles = written_table(profile(docs, text, id_col, lang), "profiles")
    compared = profiles.join(language_references(profiles), "lang", "left").withColumns({
        "character_distance": F.when(F.col("n_chars") >= MIN_CHARACTERS,
                                     jensen_shannon("characters", "usual_characters")),
        "word_distance": F.when(F.col("n_words") >= MIN_COMPARED_WORDS,
                                jensen_shannon("words", "usual_words"))})
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    mean = (F.col("character_distance") + F.col("word_distance")) / 2
    near = ((F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce(mean, F.lit(0.0)) <= MAX_MEAN_DISTANCE))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & near).alias("kept"),
        "character_distance", "word_distance")


def keep_good_documents(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                        lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns. Ids must be
    unique; rows with a NULL id stay."""
    rejected = judge(docs, text, id_col, lang).filter(~F.col("kept")).select(
        F.col("doc_id").alias(id_col))
    return docs.join(rejected, id_col, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document."""
    return judge(read_table(spark, root, "documents"))
