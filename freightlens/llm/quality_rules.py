"""Quality rules: a table of thresholds compiled into one projection over text statistics.

The statistics are Spark expressions over the whole text; no user function
runs.  Each of them is computed once, in a projection of its own, and read by
all rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.operators.selection import rows_where

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of languages written in Latin letters: English, French, German, Spanish, Italian, Portuguese, Dutch,
#: Catalan, Finnish, Estonian, Indonesian, Swahili, Tagalog, Irish and Latin.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "was", "for", "with", "a", "on", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "en", "pour",
    "der", "die", "das", "und", "zu", "ein", "eine", "mit", "von", "den", "ist", "nicht",
    "el", "los", "las", "y", "del", "una", "se", "con", "por", "para", "al",
    "il", "di", "che", "non", "per", "o", "os", "do", "da", "em", "het", "een", "van", "dat", "i", "els", "amb",
    "ja", "ei", "että", "oli", "yang", "dan", "untuk", "dengan", "na", "ya", "wa", "kwa", "ang", "ng", "sa", "mga",
    "an", "agus", "est", "ut",
)
#: Letters that none of these languages uses, from Latin Extended to the last script: where they are common, the text is in another
#: one, and stop words say nothing.  Plain ranges, since a test for the class of letters takes Java ten times as long.
OTHER_LETTERS = r"[\u00C5\u00D8\u00E5\u00F8\u0100-\u0151\u0154-\u1FFF\u2C00-\uFFFF]"

#: name, statistic, lowest and highest accepted value (None: open).  Word lengths count only in texts with
#: fewer than one in 200 characters from other languages' letters, stop words only in such texts of 50 words or more.
THRESHOLDS = (
    ("mean_word_length", "IF(200 * n_other_letters < word_chars, try_divide(word_chars, n_words), 2)", 2.0, 14.0),
    ("symbol_ratio", "try_divide(n_symbols, n_words)", None, 0.3),
    ("capital_ratio", "try_divide(n_capitals, word_chars)", None, 0.4),
    ("duplicate_line_ratio", "try_divide(n_dup_lines, n_lines)", None, 0.5),
    ("stop_word_ratio", "IF(n_words >= 50 AND 200 * n_other_letters < word_chars, try_divide(n_stop_words, n_words), 1)", 0.02, None),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs at least twice, the first time included.

    Sorting the hashes of all runs brings equal ones together, so the cost
    grows with the text as a sort does.  Texts without a repeated run, the
    most, are told apart by a hash set first.
    """
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    runs = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, runs).otherwise(F.array().cast("array<bigint>"))


def covered_words(runs: Column) -> Column:
    """Words covered by the runs (hashes by position) that occur more than once."""
    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    neighbours = F.transform(F.array(ordered), lambda s: F.filter(s, lambda run, i: (
        F.get(s, i - 1)["hash"].eqNullSafe(run["hash"]) | F.get(s, i + 1)["hash"].eqNullSafe(run["hash"]))))
    places = F.transform(neighbours, lambda s: F.sort_array(F.transform(s, lambda run: run["at"])))
    covered = F.transform(places, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n))
    return F.get(covered, F.lit(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the counts that rules may use, all long."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    bare = F.translate("text", SPACES, "")
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(OTHER_LETTERS)).cast("long").alias("n_other_letters"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(F.col("words")).alias("runs"))
    repeated = F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0)).otherwise(covered_words(F.col("runs")))
    return counted.withColumn("n_repeat_words", repeated.cast("long")).drop("runs")


def compile_rules(thresholds) -> tuple[Column, Column]:
    """(whether all rules hold, names of the broken ones) for a table of thresholds.

    A ratio without a value, such as one over no words, breaks no rule.
    """
    broken = []
    for name, statistic, low, high in thresholds:
        value = F.expr(statistic)
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value < low)
        if high is not None:
            outside = outside | (value > high)
        broken.append(F.when(outside, F.lit(name)))
    names = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return F.size(names) == 0, names


def judge_quality(docs: DataFrame, thresholds=THRESHOLDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    One row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 10 words, or over a fifth
    of them in repeated runs), kept, broken_rules.  ``thresholds`` lists
    (name, SQL expression over the statistics, lowest, highest).  A null or
    empty text has no words and fails; repeated rows and null ids are judged
    like any other; other columns are ignored.  A text in a language without
    listed stop words is judged by the other rules alone, as is a text of
    fewer than 50 words.
    """
    statistics = text_statistics(docs, id_col, text_col)
    holds, broken = compile_rules(thresholds)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdicts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                base_failed.alias("base_failed"), (~base_failed & holds).alias("kept"), broken.alias("broken_rules")]
    # Taken through a generator: a caller's filter on the verdict would otherwise be pushed below the
    # statistics, which would then be computed again inside each other.
    return rows_where(statistics, F.lit(True), verdicts)


def keep_quality(docs: DataFrame, thresholds=THRESHOLDS, text_col: str = "text") -> DataFrame:
    """The documents that pass, all columns as they were; judged row by row, so nothing is shuffled.

    Null and empty texts have no words and go; of repeated rows all stay or all go.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return judge_quality(whole, thresholds, id_col="row").where("kept").select("doc_id.*")
