"""Document-level text counts and ratios, computed with Spark's built-in functions and without a shuffle.

Words are delimited by ASCII whitespace. ``n_echo_words`` counts words that are identical to the previous word.
All statistics are 0 for a null, empty or blank text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.columns import let
from erario.llm.columns import array_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Must be a power of two, because window hashes are built by recursive doubling.
REPEAT_WINDOW = 8


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{character_class}]"))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _window_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` words by combining the hashes of its two halves."""
    if width == 1:
        return words

    def combine_hashes(half_hashes: Column) -> Column:
        count = F.size(half_hashes) - width // 2
        first, second = (
            F.slice(half_hashes, start, count) for start in (1, width // 2 + 1)
        )
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return let(_window_hashes(words, width // 2), combine_hashes)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Texts with no duplicate window skip the sort."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, index - 1)["hash"], F.get(windows, index + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, index: start - F.get(sorted_starts, index - 1)
        )
        return array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    def count_repeats(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(let(F.sort_array(windows), find_duplicate_starts), count_covered),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        let(_window_hashes(words, REPEAT_WINDOW), count_repeats),
    ).otherwise(0)


# Maps each count name to a function that computes it from a text and its words.
COUNTS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_echo_words": lambda text, words: F.size(
        F.filter(words, lambda word, index: word == F.get(words, index - 1))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: let(_non_blank_lines(text), _count_duplicates),
    "n_symbols": lambda text, words: _count_characters(text, SYMBOLS),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_exclamations": lambda text, words: F.octet_length(text)
    - F.octet_length(F.replace(text, F.lit("!"))),
}

# Maps each ratio name to its (numerator, denominator) counts. No ratio is biased by text length.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column, names: Iterable[str] = COUNTS) -> Column:
    """Return a struct of the named counts for a non-null text, splitting it into words only once."""

    def compute_counts(words: Column) -> Column:
        return F.struct(
            *(
                COUNTS[name](text, words).cast("long").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_counts)


def ratio(counts: Column, name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))
