"""Text quality filters: threshold rules compiled into a single projection of built-in functions."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.expressions import (
    WORD_CHAR,
    let,
    text_or_empty,
    expand_struct,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    le de la et les des en un du une que est pour qui dans par sur au pas plus ne se
    el de la que y en los del se las por un para con no una su al es lo como más
""".split()

# Ratio metrics available to rules, mapped to their (numerator, denominator) counts.
RATIO_METRICS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
COUNT_METRICS = frozenset(count for pair in RATIO_METRICS.values() for count in pair)


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a count or ratio metric."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "repeat_word_share", at_most=0.5),
)
# Based on the web-text filters of Rae et al. (2021).
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_chars", at_least=3, at_most=12),
    QualityRule("many_symbols", "symbols_per_word", at_most=0.1),
    QualityRule("few_stop_words", "stop_word_share", at_least=0.02),
    QualityRule("repeated_lines", "dup_line_share", at_most=0.5),
    QualityRule("bullet_list", "bullet_line_share", at_most=0.9),
    QualityRule("short_lines", "words_per_line", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each text and evaluate the rules, without a shuffle or UDF.

    Returns every input row with these columns, overwriting any with the same names:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_stop_words``
      (matched as listed or capitalised);
    * ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line) and
      ``n_bullet_lines``;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    * ``failed_rules`` (rule names, in ``rules`` order) and ``kept`` (true if no rule failed).

    Null text is treated as empty, so all its counts are 0. A ratio with a zero denominator is 0.
    Rows are evaluated independently, regardless of id, and texts are never truncated. Empty input
    produces an empty result.
    """
    rules = [QualityRule(*rule) for rule in rules]
    if (
        unknown := {rule.measure for rule in rules}
        - COUNT_METRICS
        - RATIO_METRICS.keys()
    ):
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    parsed = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    counts = let(
        parsed,
        lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_word_forms),
    )
    return expand_struct(
        docs, let(counts, lambda doc_counts: _evaluate_rules(doc_counts, rules))
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting position-tagged n-grams so duplicates are adjacent."""

    def build_tagged_ngram(_: Column, start: Column) -> Column:
        ngram = [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]
        return F.concat_ws(" ", *ngram, start.cast("string"))

    def get_word_positions(tagged_ngram: Column) -> Column:
        start = F.substring_index(tagged_ngram, " ", -1).cast("int")
        return F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def find_duplicates(ngrams: Column) -> Column:
            def equals_neighbour(_: Column, i: Column) -> Column:
                return (ngrams[i] == F.get(ngrams, i + 1)) | (
                    ngrams[i] == F.get(ngrams, i - 1)
                )

            return F.filter(sorted_ngrams, equals_neighbour)

        untagged = F.transform(
            sorted_ngrams,
            lambda ngram: F.substring_index(ngram, " ", REPEAT_NGRAM_SIZE),
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(let(untagged, find_duplicates), get_word_positions)
                )
            )
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    return let(
        F.sort_array(F.transform(start_words, build_tagged_ngram)), count_covered_words
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    violations = [F.when(_violates_rule(counts, rule), rule.name) for rule in rules]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return F.struct(
        *(counts[name].alias(name) for name in sorted(COUNT_METRICS)),
        failed_rules.alias("failed_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    )


def _violates_rule(counts: Column, rule: QualityRule) -> Column:
    if rule.measure in RATIO_METRICS:
        numerator, denominator = RATIO_METRICS[rule.measure]
        value = F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))
