"""Word-based language identification, with backoff to character n-grams for out-of-vocabulary words.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Words are lowercased sequences of letters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    lit,
    log10,
    octet_length,
    when,
)

from tickerlake.llm.arrays import (
    iter_block_slices,
    get_bytes_and_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
    preaggregate_counts,
    iter_text_blocks,
)
from tickerlake.llm.frames import (
    PortableBroadcast,
    skew_safe_join,
    sanitize_text,
    with_struct_fields,
)
from tickerlake.llm.words import TokenizedTexts
from tickerlake.sources.workspace import materialize

UNDETERMINED = "und"
# The value of `n` that marks whole-word features in a profile.
WHOLE_WORD = 0
MAX_PROFILE_ROWS = 10_000_000


def learn_profiles(
    docs: DataFrame, max_ngram: int = 4, max_features: int = 1_000_000
) -> DataFrame:
    """Build per-language frequency profiles of the words and character n-grams in `text`, from all rows with a `lang`.

    Returns `lang`, `n` (0 for a word), `feature` and `weight`: the log10 of the feature's relative frequency, shifted
    so that features missing from a language score 0. A feature is kept if its frequency is at least the number of
    languages divided by `max_features`, which limits each `n` to `max_features` rows regardless of corpus size.
    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    """
    labelled = docs.dropna(subset="lang").select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, text string, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    )

    count_ngrams = partial(_count_ngrams, max_ngram=max_ngram)
    ngrams = word_counts.mapInArrow(
        count_ngrams, "lang string, n int, text string, count bigint"
    )
    ngram_counts = ngrams.groupBy("lang", "n", "text").agg(
        F.sum("count").alias("count")
    )
    counts = word_counts.withColumn("n", lit(WHOLE_WORD)).unionByName(
        materialize(ngram_counts)
    )

    sums_by_n = (F.sum(when(col("n") == n, col("count"))) for n in range(max_ngram + 1))
    totals = materialize(counts.groupBy("lang").agg(array(*sums_by_n).alias("totals")))
    num_languages, size_bytes = totals.agg(
        count("*"), F.sum(octet_length("lang") + 8 * max_ngram + 64)
    ).first()
    min_frequency = max(num_languages, 1) / max_features
    frequency = col("count") / col("totals")[col("n")]
    features = skew_safe_join(
        counts, totals, "lang", col("text"), size_bytes or 0
    ).filter(frequency >= min_frequency)
    weight = log10(frequency) - math.log10(min_frequency / 10)
    return features.select(
        "lang", "n", col("text").alias("feature"), weight.alias("weight")
    )


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), replacing existing columns. Only `text` is read.

    Word weights are summed per language over the full text. An out-of-vocabulary word backs off to the mean weight of
    its known n-grams at the highest order with a match. The score is the top language's normalized likelihood, using
    the square root of the word count as the temperature. Ties are broken by language name in code point order. Null
    texts and texts without letters get `und` and 0, as do all texts when the profiles are empty.
    """
    rows = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow()
    if len(rows) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ROWS:,} rows: learn them with a lower max_features"
        )
    languages = sorted(rows["lang"].unique().to_pylist())
    backoff_order = [WHOLE_WORD, *range(pc.max(rows["n"]).as_py() or 0, 0, -1)]
    tables = [
        _FeatureWeights.of(rows.filter(pc.field("n") == n), n, languages)
        for n in backoff_order
    ]
    broadcast = PortableBroadcast(docs.sparkSession, (languages, tables))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast.load()
        return (
            _predict_languages(texts[block], *model)
            for texts in batches
            for block in iter_block_slices(texts)
        )

    return with_struct_fields(
        docs,
        arrow_udf(predict_batches, "lang_pred string, score double")(sanitize_text()),
    )


@dataclass(frozen=True)
class _FeatureWeights:
    """Sparse feature-by-language weight matrix for a single `n`, in CSR layout."""

    n: int
    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, n: int, languages: list[str]) -> Self:
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy())
        language_ids = pc.index_in(
            rows["lang"], pa.array(languages, rows["lang"].type)
        ).to_numpy()
        offsets = sizes_to_offsets(np.bincount(encoded.indices.to_numpy()))
        return cls(
            n,
            encoded.dictionary,
            offsets,
            language_ids[order],
            rows["weight"].to_numpy()[order],
        )

    def mean_weights(
        self, words: pa.Array, num_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words with known features, and each such word's mean feature weight per language."""
        word_ids, features = (
            (np.arange(len(words)), words)
            if self.n == WHOLE_WORD
            else _extract_char_ngrams(words, self.n)
        )
        feature_ids = (
            pc.index_in(features, self.features.cast(features.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = np.diff(self.offsets)[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], sizes)
        flat_indices = (
            np.repeat(word_ids, sizes) * num_languages + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.weights[entries], len(words) * num_languages
        ).reshape(-1, num_languages)
        match_counts = np.bincount(word_ids, minlength=len(words))
        return (
            match_counts > 0,
            sums[match_counts > 0] / match_counts[match_counts > 0, None],
        )


def _predict_languages(
    texts: pa.Array, languages: list[str], tables: list[_FeatureWeights]
) -> pa.Array:
    words = _tokenize_words(texts)
    labels = languages or [UNDETERMINED]
    weights = np.zeros((len(labels), len(words.distinct)))
    unscored = np.arange(len(words.distinct))
    for table in tables:
        is_known, means = table.mean_weights(words.distinct.take(unscored), len(labels))
        weights[:, unscored[is_known]] = means.T
        unscored = unscored[~is_known]

    totals = np.array(
        [
            sum_segments(language_weights[words.ids], words.offsets)
            for language_weights in weights
        ]
    )
    likelihoods = 10 ** (
        (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.sizes, 1))
    )
    is_determined = (words.sizes > 0) & bool(languages)
    predicted = pa.array([*labels, UNDETERMINED]).take(
        np.where(is_determined, totals.argmax(axis=0), len(labels))
    )
    return pa.record_batch(
        {"lang_pred": predicted, "score": is_determined / likelihoods.sum(axis=0)}
    ).to_struct_array()


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased letter sequences, keeping combining marks that follow a letter."""
    non_letters = r"^\pM+|[^\pL\pM]\pM*"
    return TokenizedTexts.of(texts).rewritten(
        lambda words: pc.utf8_lower(pc.replace_substring_regex(words, non_letters, " "))
    )


def _extract_char_ngrams(words: pa.Array, n: int) -> tuple[np.ndarray, pa.Array]:
    """Return (source word indices, character n-grams), padding each word with a space on both sides."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - n + 1, 0)
    starts = concat_ranges(word_starts[:-1], counts)
    sizes = char_offsets[starts + n] - char_offsets[starts]
    buffers = map(
        pa.py_buffer,
        (sizes_to_offsets(sizes), data[concat_ranges(char_offsets[starts], sizes)]),
    )
    return offsets_to_segment_ids(
        sizes_to_offsets(counts)
    ), pa.LargeStringArray.from_buffers(len(starts), *buffers).cast(words.type)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_block(block: pa.RecordBatch) -> pa.Table:
        words = _tokenize_words(block["text"])
        labels = block["lang"].dictionary_encode()
        pair_keys = words.ids * len(labels.dictionary) + np.repeat(
            labels.indices.to_numpy(), words.sizes
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        word_ids, label_ids = np.divmod(pair_keys, len(labels.dictionary))
        return pa.table(
            {
                "lang": labels.dictionary.take(label_ids),
                "text": words.distinct.take(word_ids),
                "count": counts,
            }
        )

    return preaggregate_counts(map(count_block, iter_text_blocks(batches)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_ngram: int
) -> Iterator[pa.RecordBatch]:
    def count_block(words: pa.RecordBatch, n: int) -> pa.Table:
        word_ids, ngrams = _extract_char_ngrams(words["text"], n)
        lengths = np.full(len(word_ids), n, np.int32)
        return pa.table(
            {
                "lang": words["lang"].take(word_ids),
                "n": lengths,
                "text": ngrams,
                "count": words["count"].take(word_ids),
            }
        )

    return preaggregate_counts(
        count_block(words, n)
        for words in iter_text_blocks(batches)
        for n in range(1, max_ngram + 1)
    )
