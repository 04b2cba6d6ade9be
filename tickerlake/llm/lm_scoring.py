"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. The model predicts symbols. Each frequent
token has a dedicated symbol; other tokens map to the symbol for their suffix and split its probability in proportion
to their exact counts with add-one smoothing. Every token therefore has a probability, and the counts table can grow
with the corpus: only the head (the most frequent tokens) is broadcast, and the long tail is joined.

Each training pass covers a different shard of the documents. Every task updates a local copy of the weights by
stochastic gradient ascent on its partition, and the updates are averaged in a shuffle (McDonald, Hall and Mann,
"Distributed Training Strategies for the Structured Perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
)

from tickerlake.llm.arrays import (
    iter_block_slices,
    group_into_lists,
    offsets_to_segment_ids,
    sum_segments,
    find_indices,
    preaggregate_counts,
    iter_text_blocks,
)
from tickerlake.llm.frames import PortableBroadcast, sanitize_text
from tickerlake.llm.maxent import BRANCHING_FACTOR, NUM_SYMBOLS, MaxEnt, Scorer
from tickerlake.llm.words import TokenizedTexts
from tickerlake.sources.workspace import materialize

# Words never contain spaces, so this cannot collide with a word.
END_TOKEN = " "
SUFFIX_CHARS = 3
SUFFIX_SYMBOLS = NUM_SYMBOLS // 4
# Longer words are replaced by their 128-bit digest plus suffix, which bounds the size of the head.
MAX_TOKEN_BYTES = 48
# Each task emits an update for all weights; it takes about this many tokens to amortize that cost.
TOKENS_PER_TASK = 5_000_000

_BLOCK_BYTES = 4 << 20
_PARTIAL_SCORES_SCHEMA = """
    n_tokens bigint, n_known bigint, log_counts double, log_shares double,
    tail array<struct<token: string, times: bigint>>
"""
# Weight updates are split into this many slices for averaging. Each group merges at most `_FAN_IN` copies of a slice.
_NUM_SLICES = 64
_FAN_IN = 128
_WEIGHT_UPDATE_DTYPE = np.dtype(
    [("visits", "<f4"), ("change", "<f2", BRANCHING_FACTOR)]
)


@dataclass(frozen=True)
class Vocabulary:
    """Head token counts and the token-to-symbol mapping. A symbol's mass is the sum of its tokens' add-one counts."""

    head: pa.Array
    head_counts: np.ndarray
    own_symbols: np.ndarray
    endings: pa.Array
    ending_symbols: np.ndarray
    masses: np.ndarray

    def symbols_of(self, tokens: pa.Array) -> np.ndarray:
        """Map top tokens to `own_symbols` and the rest to `ending_symbols`, whose last entry covers unlisted suffixes."""
        symbols = self.ending_symbols[
            _lookup_indices(
                pc.utf8_slice_codeunits(tokens, -SUFFIX_CHARS), self.endings
            )
        ]
        head_indices = _lookup_indices(tokens, self.head[: len(self.own_symbols)])
        symbols[head_indices >= 0] = self.own_symbols[head_indices[head_indices >= 0]]
        return symbols

    def head_counts_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not in the head."""
        return np.append(self.head_counts, 0)[find_indices(self.head, tokens)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` holds each training `token` and its `count`; `total_tokens` is its sum and `distinct_tokens` its row count.
    """

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    passes: int = 2,
    hash_bits: int = 16,
    learning_rate: float = 0.4,
    head_size: int = 500_000,
) -> LanguageModel:
    """Count all tokens in `text` and train on each document once, averaging the weights `passes` times.

    Each feature template has `2 ** hash_bits` weight rows of 64 bytes, and every task holds a full copy. The
    `head_size` most frequent tokens are broadcast. A null or empty text yields only the end token, and duplicate rows
    are counted each time. A model trained on no documents assigns probability 1 to every text.
    """
    texts = docs.select(
        sanitize_text().alias("text"),
        pmod(xxhash64("doc_id"), lit(passes)).alias("part"),
    )
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocabulary = _build_vocabulary(counts, head_size)

    maxent = MaxEnt.untrained(vocabulary.masses, hash_bits)
    num_tasks = 1 + total_tokens // (passes * TOKENS_PER_TASK)
    for shard in range(passes):
        maxent = _train_epoch(
            texts.filter(col("part") == shard),
            num_tasks,
            vocabulary,
            maxent,
            learning_rate,
        )
    return LanguageModel(counts, total_tokens, distinct_tokens, vocabulary, maxent)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of each row, returning its `doc_id` and the following columns.

    - `n_tokens`, `n_known`: the token count, and how many of those tokens were seen in training.
    - `score`, `perplexity`: the text's log10 probability under the model, and its per-token perplexity.
    - `base_score`: the log10 probability under an add-one unigram baseline.

    A null or empty text yields only the end token. IDs may be null or duplicated, and other columns are ignored.
    """
    shared = PortableBroadcast(docs.sparkSession, (model.vocabulary, model.maxent))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, maxent = shared.load()
        scorer = maxent.scorer()
        for texts in batches:
            for block in iter_block_slices(texts, _BLOCK_BYTES):
                yield _score_texts(texts[block], vocabulary, scorer)

    rows = docs.select(
        "doc_id",
        arrow_udf(score_batches, _PARTIAL_SCORES_SCHEMA)(sanitize_text()).alias("sums"),
    )
    scored = materialize(
        rows.select(monotonically_increasing_id().alias("row"), "doc_id", "sums.*")
    )

    # Skew is unlikely: tail tokens are rare in training, and each has one row per document. If a token is frequent
    # only in the scored texts, adaptive query execution splits the skewed partition.
    tail = scored.select("row", inline("tail")).join(
        model.counts.hint("shuffle_hash"), "token"
    )
    tail_sums = tail.groupBy("row").agg(
        F.sum("times").alias("tail_known"),
        F.sum(col("times") * log10(col("count") + 1)).alias("tail_log_counts"),
    )
    joined = (
        scored.drop("tail")
        .join(tail_sums, "row", "left")
        .fillna(0, ["tail_known", "tail_log_counts"])
    )
    log_counts = col("log_counts") + col("tail_log_counts")
    log_total = math.log10(model.total_tokens + model.distinct_tokens + 1)
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("tail_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays(
            [
                _hash_long_tokens(words.distinct),
                pa.array([END_TOKEN], words.distinct.type),
            ]
        ),
        np.insert(words.ids, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _hash_long_tokens(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.binary_length(words), MAX_TOKEN_BYTES)
    long_words = words.filter(is_long).to_pylist()
    digests = [
        f"{xxhash.xxh3_128_hexdigest(word.encode())} {word[-SUFFIX_CHARS:]}"
        for word in long_words
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        _tokenize(block["text"]) for block in iter_text_blocks(batches, _BLOCK_BYTES)
    )
    return preaggregate_counts(
        pa.table({"token": tokens.distinct, "count": np.bincount(tokens.ids)})
        for tokens in blocks
    )


def _build_vocabulary(counts: DataFrame, head_size: int) -> Vocabulary:
    head = _top_k_by_count(counts, head_size)
    top_tokens = head[: NUM_SYMBOLS - SUFFIX_SYMBOLS]
    top_tokens_df = counts.sparkSession.createDataFrame(top_tokens.select(["token"]))
    by_suffix = counts.join(broadcast(top_tokens_df), "token", "left_anti").groupBy(
        right("token", lit(SUFFIX_CHARS)).alias("token")
    )
    suffix_masses = materialize(by_suffix.agg(F.sum(col("count") + 1).alias("count")))
    top_suffixes = _top_k_by_count(suffix_masses, SUFFIX_SYMBOLS - 1)
    top_suffix_masses = top_suffixes["count"].to_numpy()
    remaining_mass = (
        suffix_masses.agg(F.sum("count")).first()[0] or 0
    ) - top_suffix_masses.sum()

    # Adding one to a suffix's mass accounts for its unseen tokens.
    masses = (
        np.concatenate(
            [top_tokens["count"].to_numpy(), top_suffix_masses, [remaining_mass]]
        )
        + 1
    )
    # Classes are contiguous symbols with similar suffixes, which tend to share a language and part of speech.
    labels = top_tokens["token"].to_pylist() + top_suffixes["token"].to_pylist() + [""]
    order = sorted(range(len(labels)), key=lambda i: labels[i][::-1])
    token_symbols, suffix_symbols = np.split(np.argsort(order), [len(top_tokens)])
    return Vocabulary(
        head["token"].combine_chunks(),
        head["count"].to_numpy(),
        token_symbols,
        top_suffixes["token"].combine_chunks(),
        suffix_symbols,
        masses[order],
    )


def _top_k_by_count(counts: DataFrame, size: int) -> pa.Table:
    """Return the top `size` rows by descending count. A count threshold prunes most other rows before the sort."""
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    rows_by_count = histogram.orderBy(desc("count")).limit(size).toArrow()
    thresholds = rows_by_count["count"].to_numpy()[
        np.cumsum(rows_by_count["rows"].to_numpy()) >= size
    ]
    candidates = counts.filter(col("count") >= int(thresholds.max(initial=0)))
    return candidates.orderBy(desc("count"), "token").limit(size).toArrow()


def _train_epoch(
    texts: DataFrame,
    num_tasks: int,
    vocabulary: Vocabulary,
    maxent: MaxEnt,
    learning_rate: float,
) -> MaxEnt:
    """Run one training pass and return the model with the tasks' updates averaged, weighted by per-row visit counts."""
    shared = PortableBroadcast(texts.sparkSession, (vocabulary, maxent))
    train = partial(_train_partition, shared=shared, learning_rate=learning_rate)
    changes = texts.coalesce(num_tasks).mapInArrow(
        train, "slice bigint, team bigint, rows binary"
    )
    while True:
        changes = changes.groupBy("slice", "team").applyInArrow(
            _average_weight_updates, changes.schema
        )
        if (num_tasks := -(-num_tasks // _FAN_IN)) == 1:
            break
    slices = changes.toArrow().sort_by("slice")["rows"].to_pylist()
    shared.destroy()
    if not slices:
        return maxent
    updates = np.frombuffer(b"".join(slices), _WEIGHT_UPDATE_DTYPE)
    visits = maxent.visits + updates["visits"].astype(np.int64)
    return replace(maxent, weights=maxent.weights + updates["change"], visits=visits)


def _train_partition(
    batches: Iterator[pa.RecordBatch], shared: PortableBroadcast, learning_rate: float
) -> Iterator[pa.RecordBatch]:
    vocabulary, base_model = shared.load()
    model = base_model.copy()
    initial_visits = model.visits.copy()
    for block in iter_text_blocks(batches):
        tokens = _tokenize(block["text"])
        model.train(
            vocabulary.symbols_of(tokens.distinct)[tokens.ids],
            tokens.offsets,
            learning_rate,
        )
    visits = model.visits - initial_visits
    if visits.any():
        group_id = TaskContext.get().partitionId() // _FAN_IN
        for slice_id, rows in enumerate(
            np.array_split(
                _pack_weight_updates(visits, model.weights - base_model.weights),
                _NUM_SLICES,
            )
        ):
            yield pa.record_batch(
                {"slice": [slice_id], "team": [group_id], "rows": [rows.tobytes()]}
            )


def _pack_weight_updates(visits: np.ndarray, changes: np.ndarray) -> np.ndarray:
    updates = np.empty(len(visits), _WEIGHT_UPDATE_DTYPE)
    updates["visits"], updates["change"] = visits, changes
    return updates


def _average_weight_updates(changes: pa.Table) -> pa.Table:
    updates = np.stack(
        [
            np.frombuffer(rows.as_buffer(), _WEIGHT_UPDATE_DTYPE)
            for rows in changes["rows"]
        ]
    )
    visits = updates["visits"].sum(axis=0, dtype=float)
    mean = np.einsum(
        "cr,crw->rw", updates["visits"] / np.maximum(visits, 1), updates["change"]
    )
    group_id = changes["team"][0].as_py() // _FAN_IN
    return pa.table(
        {
            "slice": changes["slice"][:1],
            "team": [group_id],
            "rows": [_pack_weight_updates(visits, mean).tobytes()],
        }
    )


def _score_texts(texts: pa.Array, vocabulary: Vocabulary, scorer: Scorer) -> pa.Array:
    """Compute partial scores per text, using P(token) = (count + 1) * (P(symbol) / symbol mass).

    The logs of the two factors are summed separately, the first for head tokens only. Other tokens go in `tail`.
    """
    tokens = _tokenize(texts)
    counts = vocabulary.head_counts_of(tokens.distinct)
    symbols = vocabulary.symbols_of(tokens.distinct)[tokens.ids]
    log_shares = np.log10(scorer(symbols, tokens.offsets) / vocabulary.masses[symbols])

    in_head = (counts > 0)[tokens.ids]
    pair_keys, tail_counts = np.unique(
        (offsets_to_segment_ids(tokens.offsets) * len(counts) + tokens.ids)[~in_head],
        return_counts=True,
    )
    text_ids, token_ids = np.divmod(pair_keys, len(counts))
    tail = pa.record_batch(
        {"token": tokens.distinct.take(token_ids), "times": tail_counts}
    ).to_struct_array()
    return pa.record_batch(
        {
            "n_tokens": tokens.sizes,
            "n_known": sum_segments(in_head, tokens.offsets),
            "log_counts": sum_segments(
                np.log10(counts + 1)[tokens.ids], tokens.offsets
            ),
            "log_shares": sum_segments(log_shares, tokens.offsets),
            "tail": group_into_lists(tail, text_ids, len(texts)),
        }
    ).to_struct_array()
