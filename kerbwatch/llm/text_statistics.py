"""Word, line and character counts used by text quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbwatch.llm import words
from kerbwatch.llm.columns import with_struct_fields

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_letterless_words",
    "n_non_letters",
)

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_SIZE = 3


def with_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add exact counts computed over the full ``text`` of each row, without a shuffle.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are
    ignored. ``word_chars`` counts the code points in words, ``n_symbols`` those in ``#*$%&|<>`` and
    ``n_non_letters`` those that are not letters. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. All counts are
    0 for null or empty text. Duplicate rows are preserved, and empty input gives an empty result.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(
        docs_df, words.make_text_udf(_compute_counts, schema)("text")
    )


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    tokens = words.split_words(texts)
    lines = words.Tokens.of(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.spellings), "")
    word_sums = _TokenAggregator(tokens)
    line_sums = _TokenAggregator(lines)
    vocabulary = tokens.spellings
    lengths = pc.utf8_length(vocabulary)
    non_letter_counts = pc.count_substring_regex(vocabulary, r"\PL")
    return words.to_struct_array(
        n_words=tokens.counts(),
        word_chars=word_sums.of_all(lengths),
        n_symbols=word_sums.of_all(pc.count_substring_regex(vocabulary, _SYMBOL)),
        n_dup_lines=line_sums.of_all(is_non_blank)
        - line_sums.of_distinct(is_non_blank),
        n_repeat_words=_count_repeated_words(tokens),
        n_lines=line_sums.of_all(is_non_blank),
        n_distinct_words=word_sums.of_distinct(np.ones(len(vocabulary))),
        n_upper_words=word_sums.of_all(pc.utf8_is_upper(vocabulary)),
        n_letterless_words=word_sums.of_all(pc.equal(non_letter_counts, lengths)),
        n_non_letters=word_sums.of_all(non_letter_counts),
    )


class _TokenAggregator:
    """Sums values over the tokens of each text, given one value per distinct token."""

    def __init__(self, tokens: words.Tokens) -> None:
        self._texts = tokens.texts
        self._owners, self._codes, self._repeats = words.distinct_pairs(
            tokens.owners, tokens.codes, len(tokens.spellings)
        )

    def of_all(self, values: pa.Array) -> np.ndarray:
        return self._per_text(np.asarray(values)[self._codes] * self._repeats)

    def of_distinct(self, values: pa.Array | np.ndarray) -> np.ndarray:
        return self._per_text(np.asarray(values)[self._codes])

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, values, self._texts).astype(np.int64)


def _count_repeated_words(tokens: words.Tokens) -> np.ndarray:
    """Count words in repeated n-grams by growing prefixes word by word and pruning unique ones."""
    starts = words.ngram_starts(tokens.owners, _WINDOW_SIZE)
    prefix_ids = tokens.owners[starts]
    for offset in range(_WINDOW_SIZE):
        extended_ids = (
            prefix_ids * len(tokens.spellings) + tokens.codes[starts + offset]
        )
        _, prefix_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(tokens.codes), bool)
    for offset in range(_WINDOW_SIZE):
        is_covered[starts + offset] = True
    return np.bincount(tokens.owners[is_covered], minlength=tokens.texts)
