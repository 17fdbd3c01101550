"""Column expressions for text metrics: word, symbol and repetition counts.

Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 5


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``TEXT_METRICS`` for a non-null text column.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by a 5-gram that occurs
    more than once.
    """
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _evaluate_once(non_blank_lines, _count_duplicates),
            when(
                size(words) > _NGRAM_SIZE,
                _evaluate_once(_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
        )
        return struct(
            *(v.cast("bigint").alias(name) for name, v in zip(TEXT_METRICS, values))
        )

    return _evaluate_once(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_metrics
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _word_ngrams(words: Column) -> Column:
    """Build word n-grams without ``slice``, which in a lambda copies the whole array per n-gram."""
    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + n) for n in range(_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic time."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + step)["window"] for step in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(lit(_NGRAM_SIZE), start - get(starts, index - 1))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    indexed_ngrams = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    starts = _evaluate_once(sort_array(indexed_ngrams), find_repeated_starts)
    return when(
        _count_duplicates(windows) > 0, _evaluate_once(starts, count_covered_words)
    ).otherwise(0)
