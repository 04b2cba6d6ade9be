"""Text statistics used for quality scoring."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from tickerlake.llm.arrays import (
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from tickerlake.llm.frames import make_text_udf, sanitize_text
from tickerlake.llm.words import WORD_PATTERN, TokenizedTexts

# Maps each count column to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": "0123456789",
    "n_punctuation": ".,;:!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)
# Maps each feature to its (numerator, denominator) count columns.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts() -> Column:
    """Return a struct of `COUNT_COLUMNS` for the full `text`. All counts are 0 if it is null or has no words.

    `word_chars` counts code points, and short words have at most three. `n_repeat_words` counts the words covered by
    a trigram that occurs more than once in the text. Lines are split on line feeds, and blank lines are ignored.
    `n_dup_lines` counts the lines that duplicate an earlier line.
    """
    return make_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(sanitize_text())


def features(counts: Column) -> dict[str, Column]:
    """Compute the `FEATURES` ratios from a struct of counts. A ratio is 0 when its denominator is 0."""
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(
        pc.split_pattern(texts, "\n"),
        lambda distinct: pc.match_substring_regex(distinct, WORD_PATTERN),
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_stats = {"word_chars": word_lengths, "n_short_words": word_lengths <= 3}
    vocab_bytes, vocab_offsets = get_bytes_and_offsets(words.distinct)
    for name, characters in CHARACTER_CLASSES.items():
        word_stats[name] = sum_segments(
            np.isin(np.arange(256), list(characters.encode()))[vocab_bytes],
            vocab_offsets,
        )

    counts = {
        name: sum_segments(values[words.ids], words.offsets)
        for name, values in word_stats.items()
    }
    counts |= {
        "n_words": words.sizes,
        "n_distinct_words": _count_distinct_words(words),
        "n_repeat_words": sum_segments(_in_repeated_trigram(words), words.offsets),
        "n_lines": lines.sizes,
        "n_dup_lines": lines.sizes - _count_distinct_words(lines),
    }
    return pa.record_batch(counts).select(COUNT_COLUMNS).to_struct_array()


def _count_distinct_words(words: TokenizedTexts) -> np.ndarray:
    text_count = len(words.sizes)
    return np.bincount(
        pd.unique(words.ids * text_count + offsets_to_segment_ids(words.offsets))
        % text_count,
        minlength=text_count,
    )


def _in_repeated_trigram(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    word_ids = words.ids
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts] * vocab_size + word_ids[starts]
    for offset in (1, 2):
        ngram_ids = pd.factorize(ngram_ids * vocab_size + word_ids[starts + offset])[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered
