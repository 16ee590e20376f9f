"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a column expression over the words and lines of one text, so
a table of rules costs one pass without a shuffle or a user function. A word
is a run of anything but ASCII white space (space, 0x09-0x0D); NULL counts as
an empty text, which has no words and fails every rule that asks for some.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

BLANKS, WORD = "[ \\t-\\r]+", "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
# Common short words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "den", "von", "zu", "das", "de", "la",
              "le", "les", "et", "des", "en", "que", "el", "los", "las", "y", "un", "une")


@dataclass(frozen=True)
class Rule:
    """A text passes if `low` <= measure <= `high`; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def measures(documents: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words and n_lines.

    n_repeat_words counts the words that lie in a window of three words found
    at least twice in the text. A window is one number, its hash in the upper
    bits and its position in the lower ones, as many as the text's length
    needs. Sorted, equal windows are neighbours, and the words that the
    repeated ones cover are summed along their positions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    read = documents.select(
        "doc_id", words.alias("w"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"))
    windows = read.select(
        "*", F.ceil(F.log2(F.size("w") + 1)).cast("int").alias("bits"),
        F.filter("w", lambda w: F.lower(w).isin(*STOP_WORDS)).alias("stop")).select(
        "doc_id", "w", "bits", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"), F.size("stop").cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(w) > 3 THEN sort_array(transform(sequence(0, size(w) - 3),
                    i -> shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), bits) | i)) END""").alias("s"))
    repeated = windows.drop("w").withColumn("at", F.expr(
        """sort_array(transform(
               filter(s, (x, k) -> (k > 0 AND shiftright(s[k - 1], bits) = shiftright(x, bits))
                                OR (k + 1 < size(s) AND shiftright(s[k + 1], bits) = shiftright(x, bits))),
               x -> x & (shiftleft(1L, bits) - 1)))"""))
    covered = F.expr("""aggregate(at, named_struct('n', 0L, 'end', 0L),
                           (a, i) -> named_struct('n', a.n + i + 3 - greatest(a.end, i), 'end', i + 3), a -> a.n)""")
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("s", "at", "bits")


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
          max_repeated_share: float = 0.5) -> DataFrame:
    """Counts of every document with `base_failed` (too short or too repetitive) and `kept` (it passes every rule too)."""
    counts = measures(documents)
    ratios = {"mean_word_chars": _ratio("word_chars", "n_words"), "symbol_ratio": _ratio("n_symbols", "word_chars"),
              "stop_word_ratio": _ratio("n_stop_words", "n_words"),
              "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines")}
    passed = F.lit(True)
    for rule in rules:
        value = ratios.get(rule.measure, F.col(rule.measure))
        if rule.low is not None:
            passed = passed & (value >= rule.low)
        if rule.high is not None:
            passed = passed & (value <= rule.high)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > 100 * max_repeated_share * F.col("n_words")))
    return counts.select("*", failed.alias("base_failed"), (~failed & passed).alias("kept"))
