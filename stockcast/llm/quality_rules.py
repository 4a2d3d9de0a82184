"""Quality rules: a threshold table compiled into one projection.

Every rule bounds one measure of a text: its length, the share of symbols, of stop
words, or of repeated, bulleted or cut-off lines. All measures are built-in column
expressions, so the rules run inside the scan's own stage, without a shuffle and
without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .native import BLANKS, let, unused, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "by", "on", "are", "this",
    "der", "die", "das", "und", "von", "zu", "mit", "den", "ist", "im", "nicht", "ein", "eine", "auf", "für",
    "le", "la", "les", "des", "et", "un", "une", "du", "en", "que", "qui", "dans", "pour", "par", "est",
    "el", "los", "las", "y", "por", "con", "para", "se", "del", "su", "al", "como", "no", "de",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; a missing bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", 50, None),
    Rule("repetition", "repeated_word_ratio", None, 0.5),
    Rule("word_length", "mean_word_chars", 2.5, 14),
    Rule("symbols", "symbol_word_ratio", None, 0.1),
    Rule("stop_words", "stop_word_ratio", 0.03, None),
    Rule("duplicate_lines", "dup_line_ratio", None, 0.5),
    Rule("bullet_lines", "bullet_line_ratio", None, 0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", None, 0.3),
)

#: Rules whose failure alone is reported as ``base_failed``.
BASE_RULES = ("length", "repetition")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more.

    Windows are compared by 64-bit hash. Sorting (hash, position) brings equal windows
    together; the positions of the repeated ones, in order, then cover
    ``min(3, distance to the previous one)`` new words each."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(rows: Column) -> Column:
            equal = lambda x, k: (x["h"] == F.get(rows, k - 1)["h"]) | (x["h"] == F.get(rows, k + 1)["h"])
            repeated = F.filter(rows, lambda x, k: F.coalesce(equal(x, k), F.lit(False)))
            places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
            steps = let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3), x - F.coalesce(F.get(p, k - 1), F.lit(-3)))))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, count))

    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def _line_measures(text: Column) -> Column:
    """Counts over the lines that hold a word."""
    full = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    return let(
        full,
        lambda lines: F.struct(
            F.size(lines).alias("n"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup"),
            F.size(F.filter(lines, lambda x: F.ltrim(x).rlike(r"^[-*•]\s"))).alias("bullet"),
            F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).alias("ellipsis"),
        ),
    )


def _word_measures(text: Column) -> Column:
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).alias("n"),
            F.length(F.array_join(words, "")).alias("chars"),
            _repeated_words(words).alias("repeated"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("stop"),
        ),
    )


def passes(rule: Rule) -> Column:
    """The rule as a condition; a measure without a value (no words) fails a lower bound."""
    value = F.col(rule.measure)
    low = F.lit(True) if rule.low is None else F.coalesce(value >= rule.low, F.lit(False))
    return low if rule.high is None else low & F.coalesce(value <= rule.high, F.lit(True))


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Judge each row of ``docs`` by ``rules``.

    Adds the measures, ``failed`` (names of the broken rules, in table order),
    ``base_failed`` and ``kept``. Other columns pass through, except those that share a
    name with an added one, which are replaced. Null and empty texts have no words:
    counts are 0, ratios null, and they fail every rule with a lower bound. Rows are
    judged one by one, so repeated rows get equal verdicts."""
    body = F.coalesce(F.col(text), F.lit(""))
    of_words, of_lines = unused(docs, "_words"), unused(docs, "_lines")
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    added = {
        "n_words": F.col(f"{of_words}.n").cast("long"),
        "word_chars": F.col(f"{of_words}.chars").cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.col(f"{of_lines}.n").cast("long"),
        "n_dup_lines": F.col(f"{of_lines}.dup").cast("long"),
        "n_bullet_lines": F.col(f"{of_lines}.bullet").cast("long"),
        "n_ellipsis_lines": F.col(f"{of_lines}.ellipsis").cast("long"),
        "n_repeat_words": F.col(f"{of_words}.repeated").cast("long"),
        "n_stop_words": F.col(f"{of_words}.stop").cast("long"),
    }
    ratios = {
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_word_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }
    broken = F.array_compact(F.array(*(F.when(~passes(r), r.name) for r in rules)))
    return (
        docs.withColumns({of_words: _word_measures(body), of_lines: _line_measures(body)})
        .withColumns(added)
        .drop(of_words, of_lines)
        .withColumns(ratios)
        .withColumn("failed", broken)
        .withColumns(
            {
                "base_failed": F.arrays_overlap(F.col("failed"), F.array(*map(F.lit, BASE_RULES))),
                "kept": F.size("failed") == 0,
            }
        )
    )
