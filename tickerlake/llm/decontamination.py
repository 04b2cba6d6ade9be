"""Detect documents that contain a benchmark item, even if its passages are reordered.

Tokens are runs of letters and digits, ignoring case, accents and punctuation; each Chinese or Japanese character is
a separate token. A seed is an n-gram of `min_match` tokens. A single scan reduces each document to an excerpt of the
tokens that may match benchmark seeds, which is empty for most documents. Excerpts are joined to items on their seeds,
and candidate pairs with enough overlap are verified with greedy string tiling.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from tickerlake.llm.arrays import (
    group_into_lists,
    build_list_array,
    offsets_to_segment_ids,
    rolling_hashes,
)
from tickerlake.llm.frames import (
    document_key,
    skew_safe_join,
    make_text_udf,
    unique_column_name,
    sanitize_text,
)
from tickerlake.llm.tiling import greedy_string_tiling
from tickerlake.llm.words import TokenizedTexts
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.sources.workspace import materialize

MIN_MATCH = 4
THRESHOLD = 0.5
# Cap the seed filter at 2^28 bits (32 MiB). A more saturated filter only passes more false positives to the join.
MAX_FILTER_BITS = 28
# A seed that occurs in more items than this is treated as template text.
MAX_ITEMS_PER_SEED = 16

_ACCENTS_AND_INVISIBLES = r"[\x{0300}-\x{036F}\p{Cf}]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_GAP_TOKEN = 0
_TILES_TYPE = "array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Flag each row of `docs` (`doc_id`, `text`) that contains an item of `benchmark` (`item_id`, `text`).

    An item matches if tiles of at least `min_match` tokens cover at least `threshold` of its tokens. The result has
    `doc_id`, `contaminated`, the match count `n_items`, and the `item_id`, `coverage` and `tiles` of the item with the
    highest coverage (lowest ID on a tie). Tile positions are token offsets. A clean document has coverage 0.

    Null and empty texts never match, nor do items shorter than `min_match` tokens. Items with identical tokens are
    deduplicated, keeping the lowest ID. IDs may be null or duplicated: each row is checked on its own full text,
    regardless of length. Other columns are ignored. With an empty benchmark every document is clean, and empty `docs`
    returns no rows.
    """
    excerpts, matches = _find_benchmark_matches(docs, benchmark, min_match, threshold)
    sort_key = struct(-col("coverage"), "item_id", "item")
    best_match = min_by(struct("item_id", "coverage", "tiles"), sort_key)
    match_summary = matches.groupBy("row").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return excerpts.join(match_summary, "row", "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, min_match, threshold)
    key_col = unique_column_name(docs, "contaminated")
    contaminated_keys = materialize(
        matches.select(col("key").alias(key_col)).distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == col(key_col),
        "left_anti",
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return one excerpt per document with a unique `row` ID, and the (row, item) pairs that meet the threshold."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    total_tokens = items.agg(F.sum("n_tokens")).first()[0] or 0
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(items, total_tokens)
    )
    extract = partial(_extract_excerpts, min_match=min_match, seed_filter=seed_filter)
    excerpt = make_text_udf(
        extract, "seeds array<bigint>, excerpt array<bigint>, positions array<bigint>"
    )(sanitize_text())
    keyed_docs = docs.select(
        "doc_id", document_key().alias("key"), excerpt.alias("cut")
    )
    excerpts = materialize(
        keyed_docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "key", "cut.*"
        )
    )

    seeds = excerpts.select("row", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = skew_safe_join(
        seeds,
        _build_seed_index(items, min_match, threshold),
        "seed",
        col("row"),
        64 * total_tokens,
    )
    max_coverage = (F.sum("seed_tokens") + F.max("template_tokens")) / F.max("n_tokens")
    candidates = (
        seed_matches.groupBy("row", "item")
        .agg(max_coverage.alias("reachable"))
        .filter(col("reachable") >= threshold)
    )
    pairs = skew_safe_join(
        candidates, items.drop("seeds"), "item", col("row"), 64 * total_tokens
    ).join(excerpts, "row")

    tiled = pairs.withColumn("tiles", _match_tiles(min_match))
    n_covered = aggregate(
        "tiles.length", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    matches = tiled.withColumn("coverage", n_covered / col("n_tokens")).filter(
        col("coverage") >= threshold
    )
    return excerpts, matches.select(
        "row", "key", "item", "item_id", "coverage", "tiles"
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return deduplicated items long enough to tile, with a surrogate key `item`, tokens and per-position seeds."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens, offsets = _hash_tokens(texts)
        starts, seeds = _hash_seeds(tokens, offsets, min_match)
        seed_lists = group_into_lists(
            seeds, offsets_to_segment_ids(offsets)[starts], len(texts)
        )
        return pa.StructArray.from_arrays(
            [build_list_array(tokens, offsets), seed_lists], ["tokens", "seeds"]
        )

    tokenized = make_text_udf(tokenize, "tokens array<bigint>, seeds array<bigint>")(
        sanitize_text()
    )
    items = benchmark.select("item_id", tokenized.alias("item")).select(
        "item_id", "item.*"
    )
    deduplicated = items.groupBy("tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    keyed_items = deduplicated.withColumns(
        {"item": monotonically_increasing_id(), "n_tokens": size("tokens")}
    )
    return keyed_items.filter(col("n_tokens") >= min_match)


def _build_seed_index(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Build an inverted index from seeds to items, with the number of item tokens that each seed covers.

    Template seeds would fan out the join, pairing each document that has them with every item using the template.
    They are dropped from an item if they cannot meet the threshold on their own, and the tokens they cover are instead
    counted toward the coverage upper bound of each of its candidates.
    """
    seed_positions = items.select(
        "item", "n_tokens", posexplode("seeds").alias("position", "seed")
    )
    template_flags = seed_positions.groupBy("seed").agg(
        (count_distinct("item") > MAX_ITEMS_PER_SEED).alias("in_template")
    )
    token_position = explode(sequence("position", col("position") + (min_match - 1)))
    covered_tokens = seed_positions.join(template_flags, "seed").withColumn(
        "token", token_position
    )
    template_counts = covered_tokens.groupBy("item").agg(
        count_distinct(when(col("in_template"), col("token"))).alias("template_tokens")
    )
    by_seed = covered_tokens.groupBy("item", "n_tokens", "seed", "in_template")
    seeds = by_seed.agg(count_distinct("token").alias("seed_tokens"))
    should_index = ~col("in_template") | (
        col("template_tokens") / col("n_tokens") >= threshold
    )
    return materialize(
        seeds.join(template_counts, "item").filter(should_index).drop("in_template")
    )


def _build_seed_filter(items: DataFrame, total_tokens: int) -> np.ndarray:
    """Build a bitmap of the benchmark's seeds, indexed by their high bits (a single-hash Bloom filter)."""
    index_bits = min(MAX_FILTER_BITS, total_tokens.bit_length() + 10)
    slots = items.select(explode("seeds").alias("seed")).select(
        shiftrightunsigned("seed", 64 - index_bits).alias("slot")
    )
    word_masks = slots.groupBy(shiftright("slot", 6).alias("word")).agg(
        expr("bit_or(1L << int(slot & 63)) AS bits")
    )
    mask_table = word_masks.toArrow()
    bitmap = np.zeros(1 << (index_bits - 6), np.int64)
    bitmap[mask_table["word"].to_numpy()] = mask_table["bits"].to_numpy()
    return bitmap


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit token hashes and each text's offsets into them. No hash equals `_GAP_TOKEN`."""

    def normalize(words: pa.Array) -> pa.Array:
        stripped = pc.replace_substring_regex(
            pc.utf8_normalize(words, "NFKD"), _ACCENTS_AND_INVISIBLES, ""
        )
        return pc.replace_substring_regex(
            pc.utf8_lower(stripped), rf"({_UNSPACED_SCRIPTS})|[^\pL\pN\pM]+", r" \1 "
        )

    tokenized = TokenizedTexts.of(texts).rewritten(normalize)
    vocabulary = tokenized.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (hashes.view(np.int64) | 1)[tokenized.ids], tokenized.offsets


def _hash_seeds(
    tokens: np.ndarray, offsets: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the seeds that do not cross a text boundary."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(tokens)) + min_match <= text_ends)
    return starts, rolling_hashes(tokens, min_match).view(np.int64)[starts]


def _extract_excerpts(
    texts: pa.Array, min_match: int, seed_filter: Broadcast
) -> pa.Array:
    """Return each text's seeds that pass the filter and the tokens they cover, with `_GAP_TOKEN` between spans."""
    tokens, offsets = _hash_tokens(texts)
    starts, seeds = _hash_seeds(tokens, offsets, min_match)
    bitmap = seed_filter.value
    slots = (seeds.view(np.uint64) >> np.uint64(59 - len(bitmap).bit_length())).view(
        np.int64
    )
    hit_indices = np.flatnonzero(bitmap[slots >> 6] >> (slots & 63) & 1)

    covered = np.unique(starts[hit_indices, None] + np.arange(min_match))
    span_ends = np.flatnonzero(np.diff(covered) > 1)
    excerpt = np.insert(tokens[covered], span_ends + 1, _GAP_TOKEN)
    positions = np.insert(covered, span_ends + 1, covered[span_ends])
    text_ids = offsets_to_segment_ids(offsets)
    fields = {
        "seeds": group_into_lists(
            seeds[hit_indices], text_ids[starts[hit_indices]], len(texts)
        ),
        "excerpt": group_into_lists(excerpt, text_ids[positions], len(texts)),
        "positions": group_into_lists(
            positions - offsets[text_ids[positions]], text_ids[positions], len(texts)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _match_tiles(min_match: int) -> Column:
    """Build a column of the tiles shared by an item's `tokens` and a document's `excerpt`, sorted by item position."""

    def compute_tiles(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tilings = []
        for item, excerpt, doc_positions in zip(
            items, excerpts, positions, strict=True
        ):
            tiles = greedy_string_tiling(
                item.values.to_numpy().tolist(),
                excerpt.values.to_numpy().tolist(),
                min_match,
            )
            tilings.append(
                [
                    (item_start, doc_positions[excerpt_start].as_py(), length)
                    for item_start, excerpt_start, length in sorted(tiles)
                ]
            )
        return pa.array(
            tilings,
            pa.list_(
                pa.struct(
                    dict.fromkeys(["item_start", "doc_start", "length"], pa.int64())
                )
            ),
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    return arrow_udf(compute_tiles, _TILES_TYPE).asNondeterministic()(
        "tokens", "excerpt", "positions"
    )
