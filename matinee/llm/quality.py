"""Document quality filtering on text statistics, using two fixed rules followed by learned rules.

This module uses only built-in DataFrame functions and never shuffles document text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import bind, deterministic_uniform, text_or_empty, total
from matinee.llm.decision_lists import DecisionList, learn_decision_list
from matinee.runtime import materialize
from matinee.sizes import coalesce_if_tiny

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Features for the learned rules. Each is a ratio of two counts, or 0 if the denominator is 0.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_case_share": ("n_upper", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` with counts and :data:`FEATURES` computed over each document's full text.

    All statistics are 0 for null or empty text. Words are delimited by ASCII whitespace, and blank
    lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in any 5-gram that occurs more than once in the text. Each input
    row produces one output row, regardless of its id.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", "")),
        "n_upper": F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(r"\p{Lu}+"), 0), "")
        ),
    }
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    # Emit words and lines from a generator (inline) so that each count does not recompute them.
    doc_counts = texts.select("*", F.inline(F.array(words_and_lines))).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in FEATURES.items()
    }
    return doc_counts.withColumns(ratios)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so only the remainder need an exact comparison.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(repeat_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return total(F.transform(repeat_starts, count_newly_covered))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, build_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(exact_count)
    )


def fails_base_rules() -> Column:
    """Return a predicate on :func:`text_statistics` for texts that are too short or repetitive."""
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules that reject low-quality documents that pass the fixed rules.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality. Rows with a null in either
    column are ignored. If an id has several labels, the highest is used. Without labels, no rules
    are learned.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("bad")
    )
    labelled = statistics.filter(~fails_base_rules()).join(doc_labels, "doc_id")
    examples = materialize(
        labelled.select("doc_id", "bad", *FEATURES), "quality-examples"
    )
    return learn_decision_list(
        coalesce_if_tiny(examples),
        list(FEATURES),
        F.col("bad"),
        deterministic_uniform("doc_id") < 1 / 3,
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first learned ``rule`` that rejects the row, if any."""
    matched_rule = rules.first_match()
    passes_rules = ~fails_base_rules() & matched_rule.isNull()
    return statistics.withColumns(
        {"base_failed": fails_base_rules(), "kept": passes_rules, "rule": matched_rule}
    )
