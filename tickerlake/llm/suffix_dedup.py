"""Exact substring deduplication across a corpus, using a distributed merge sort of suffixes.

A window is a substring of `min_length` bytes. Sorting one suffix per window would shuffle about a hundred times the
corpus size, so the suffix array is sparse. Each window is anchored at its minimizer, the n-gram with the smallest
hash. The anchor depends only on the window's bytes, so identical windows get the same anchor, while dozens of adjacent
windows share one. All of these windows are covered by the anchor's suffix (truncated at the end of the last window)
and its context (the preceding bytes, back to the start of the first window).

Tasks sort their suffixes and shuffle them as front-coded runs to buckets, which co-locate identical anchors. Each
bucket merges its runs with a loser tree. Two suffixes match when their common prefix and the common suffix of their
contexts total at least `min_length` bytes. Hashes are only used for partitioning; matches are found by comparing bytes.

Each run is split into a bounded number of parts. If there are more buckets than that, runs are shuffled in several
rounds, each resolving one more digit of the bucket id, and are merged and repartitioned between rounds (Kurpicz,
Mehnert, Sanders and Schimek, "Scalable Distributed String Sorting", 2024).
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tickerlake.functions.columns import before
from tickerlake.llm.arrays import get_bytes_and_offsets, concat_ranges, rolling_hashes
from tickerlake.llm.frames import document_key, total_text_bytes, unique_column_name
from tickerlake.llm.suffix_runs import (
    Suffix,
    common_prefix_length,
    decode_run,
    encode_run,
    merge_runs,
)

# Target bytes of input text per sorted run and per merge bucket.
RUN_BYTES = 8 << 20
BUCKET_BYTES = 6 << 20
MAX_PARTS = 4_096
# An extra round reshuffles every run, so let buckets grow by up to this factor before adding one.
MAX_BUCKET_GROWTH = 3
# Hot anchor detection samples one in SAMPLE_STEP documents and returns at most MAX_HOT_ANCHORS anchors.
SAMPLE_STEP = 64
MAX_HOT_ANCHORS = 1_000_000

_SCAN_BYTES = 1 << 15
_POSITION_BITS = np.uint64(2**24 - 1)
_RUN_PARTS_SCHEMA = "bucket bigint, run binary, settled binary"
_SPAN_COLUMNS = ["doc", "digest", "start", "end"]
_SPAN_DTYPE = np.dtype((np.int64, len(_SPAN_COLUMNS)))


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, max_group: int = 20_000
) -> DataFrame:
    """Remove from `text` every substring of at least `min_length` UTF-8 bytes that occurs elsewhere in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross document
    boundaries. Returns every row with these columns added, overwriting columns with the same names:

    - `spans`: the maximal removed byte ranges, sorted, as `start` and exclusive `end`.
    - `kept_bytes`: the remaining bytes, concatenated.
    - `kept_text`: `kept_bytes` decoded as text, with U+FFFD replacing partially removed characters.

    Null text is treated as empty and long text is searched in full. Empty input returns no rows. Duplicate rows match
    each other like any other documents, and `doc_id` may be null or non-unique. Other columns pass through unchanged.

    `max_group` only affects skew handling, not the result. If an anchor has more distinct (context, suffix) pairs than
    this, as with a short line of boilerplate, its windows are sorted individually to spread them across all buckets.
    """
    if not 1 <= min_length <= 1 << 20:
        raise ValueError("min_length must lie between 1 byte and 1 MiB")
    content = coalesce("text", lit("")).cast("binary")
    texts = docs.select(document_key().alias("key"), content.alias("text")).select(
        "key.*", "text"
    )
    duplicate_spans = _find_duplicate_spans(
        texts.filter(F.length("text") >= min_length), min_length, max_group
    )

    match_col = unique_column_name(docs, "found")
    doc_spans = _merge_spans(duplicate_spans).select(
        struct("key", "spans").alias(match_col)
    )
    joined = docs.join(doc_spans, document_key() == col(match_col)["key"], "left")
    with_spans = joined.withColumn(
        "spans", coalesce(col(match_col)["spans"], array())
    ).drop(match_col)
    deduplicated = with_spans.withColumn(
        "kept_bytes", _remove_spans(content, col("spans"))
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(texts: DataFrame, length: int, max_group: int) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows."""
    spark = texts.sparkSession
    base, steps = _choose_bucket_radix(
        max(
            spark.sparkContext.defaultParallelism,
            total_text_bytes(texts) / BUCKET_BYTES,
            2,
        )
    )
    n_partitions = min(base**steps, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def shuffle_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(
            n_partitions, (col("bucket") % n_partitions).cast("int")
        ).sortWithinPartitions("bucket")

    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, length, max_group)
    )
    runs = texts.mapInArrow(
        partial(
            _build_sorted_runs,
            length=length,
            crowded=hot_anchors,
            base=base,
            steps=steps,
        ),
        _RUN_PARTS_SCHEMA,
    )
    for n_digits in range(2, steps + 1):
        runs = shuffle_by_bucket(runs).mapInArrow(
            partial(_merge_and_repartition, modulus=base**n_digits), _RUN_PARTS_SCHEMA
        )
    schema = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
    return shuffle_by_bucket(runs).mapInArrow(
        partial(_find_spans_in_buckets, length=length), schema
    )


def _choose_bucket_radix(target_buckets: float) -> tuple[int, int]:
    """Return the base and the minimum number of digits needed to address roughly `target_buckets` buckets."""
    n_digits = max(
        1, math.ceil(math.log(target_buckets / MAX_BUCKET_GROWTH, MAX_PARTS))
    )
    return min(math.ceil(target_buckets ** (1 / n_digits)), MAX_PARTS), n_digits


def _find_hot_anchors(texts: DataFrame, length: int, max_group: int) -> np.ndarray:
    """Return sorted hashes of anchors with over `max_group` distinct (context, suffix) pairs, estimated by sampling."""

    def hash_anchor_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["text"])
            for keys, starts, _, ends in _iter_anchors(
                data, offsets, length, np.empty(0, np.int64)
            ):
                digests = [
                    xxhash.xxh3_64_intdigest(data[start:end])
                    for start, end in zip(starts, ends, strict=True)
                ]
                yield pa.record_batch(
                    {"key": keys, "digest": np.array(digests, np.uint64).view(np.int64)}
                )

    sample = texts.filter(pmod(xxhash64("doc", "digest"), lit(SAMPLE_STEP)) == 0)
    counts = (
        sample.mapInArrow(hash_anchor_spans, "key bigint, digest bigint")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot_anchors = counts.filter(col("count") * SAMPLE_STEP > max_group).orderBy(
        desc("count"), "key"
    )
    return np.sort(hot_anchors.limit(MAX_HOT_ANCHORS).toArrow()["key"].to_numpy())


def _iter_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, crowded: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each chunk's anchors as a four-row array: hash, first window start, position and last window end."""
    ngram_size = max(1, length // 5)
    breaks = np.union1d(offsets, offsets - length + 1)
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
        hashes = rolling_hashes(chunk, ngram_size)
        min_pos = _sliding_argmin(hashes, length - ngram_size + 1)
        chunk_breaks = (
            breaks[
                slice(
                    *np.searchsorted(breaks, [chunk_start, chunk_start + len(min_pos)])
                )
            ]
            - chunk_start
        )
        bounds = np.union1d(
            np.flatnonzero(min_pos[1:] != min_pos[:-1]) + 1,
            [0, *chunk_breaks, len(min_pos)],
        )
        doc_ends = offsets[np.searchsorted(offsets, chunk_start + bounds[:-1], "right")]
        fits_in_doc = chunk_start + bounds[:-1] + length <= doc_ends
        starts = bounds[:-1][fits_in_doc]
        stops = bounds[1:][fits_in_doc]
        anchors = np.vstack(
            [
                hashes.view(np.int64)[min_pos[starts]],
                starts,
                min_pos[starts],
                stops - 1 + length,
            ]
        )

        is_hot = np.searchsorted(crowded, anchors[0], "right") > np.searchsorted(
            crowded, anchors[0]
        )
        if is_hot.any():
            windows = concat_ranges(starts[is_hot], (stops - starts)[is_hot])
            keys = rolling_hashes(chunk, length).view(np.int64)[windows]
            anchors = np.hstack(
                [
                    anchors[:, ~is_hot],
                    np.vstack([keys, windows, windows, windows + length]),
                ]
            )
        anchors[1:] += chunk_start
        yield anchors


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of `width` hashes, comparing only the upper bits."""
    keys = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & _POSITION_BITS).view(np.int64)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    length: int,
    crowded: Broadcast,
    base: int,
    steps: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending, n_pending = [], 0
        for anchors in _iter_anchors(
            *get_bytes_and_offsets(batch["text"]), length, crowded.value
        ):
            pending.append(anchors)
            n_pending += anchors.shape[1]
            # Typical text has one anchor per 0.4 window lengths; periodic text has many more.
            if 0.4 * max(length, 100) * n_pending >= RUN_BYTES:
                yield _build_sorted_run(batch, np.hstack(pending), base, steps)
                pending, n_pending = [], 0
        if n_pending:
            yield _build_sorted_run(batch, np.hstack(pending), base, steps)


def _build_sorted_run(
    batch: pa.RecordBatch, anchors: np.ndarray, base: int, steps: int
) -> pa.RecordBatch:
    """Sort the anchors' suffixes and partition the run, starting from a pseudorandom source bucket.

    Anchors with the same context and suffix are known duplicates. One stays in the run and all their spans are recorded
    in `settled`, so no single bucket receives every copy of a passage.
    """
    data, offsets = get_bytes_and_offsets(batch["text"])
    keys, starts, positions, ends = anchors[:, np.argsort(anchors[1])]
    rows = np.searchsorted(offsets, starts, "right") - 1
    doc_keys = np.column_stack([batch["doc"], batch["digest"]])[rows]
    locations = np.column_stack(
        [doc_keys, positions - offsets[rows], (keys >> 20) % base**steps]
    )

    text = data[starts[0] : ends[-1]].tobytes()
    bounds = zip(
        *(np.vstack([starts, positions, ends]) - starts[0]).tolist(), strict=True
    )
    first_seen: dict[tuple[bytes, bytes], int] = {}
    canonical_idx = np.array(
        [
            first_seen.setdefault((text[pos:end], text[start:pos]), i)
            for i, (start, pos, end) in enumerate(bounds)
        ]
    )
    run = sorted(first_seen)

    duplicate_idx = np.flatnonzero(np.bincount(canonical_idx)[canonical_idx] > 1)
    is_span_start = np.append(
        True, starts[duplicate_idx[1:]] >= ends[duplicate_idx[:-1]]
    )[: len(duplicate_idx)]
    first = duplicate_idx[is_span_start]
    last = duplicate_idx[np.roll(is_span_start, -1)]
    known_spans = np.column_stack(
        [
            doc_keys[first],
            starts[first] - offsets[rows[first]],
            ends[last] - offsets[rows[first]],
        ]
    )
    source_bucket = xxhash.xxh3_64_intdigest(locations[0]) % base**steps
    return _partition_run(
        run,
        locations[[first_seen[entry] for entry in run]],
        known_spans,
        source_bucket,
        base,
    )


def _partition_run(
    run: list[tuple[bytes, bytes]],
    locations: np.ndarray,
    settled: np.ndarray,
    source_bucket: int,
    modulus: int,
) -> pa.RecordBatch:
    """Partition a sorted run of (suffix, context) pairs across buckets that share the high digits of `source_bucket`.

    Each suffix goes to the bucket whose low digits match its target bucket. The known duplicate spans in `settled` are
    deduplicated and spread across the parts. Duplicate rows share a key, so one task would otherwise get all their spans.
    """
    indices_by_bucket = defaultdict(list)
    for i, bucket in enumerate(
        (source_bucket - source_bucket % modulus + locations[:, 3] % modulus).tolist()
    ):
        indices_by_bucket[bucket].append(i)
    parts = [
        encode_run(*zip(*(run[i] for i in indices), strict=True), locations[indices])
        for indices in indices_by_bucket.values()
    ]
    span_chunks = [
        chunk.astype("<i8").tobytes()
        for chunk in np.array_split(np.unique(settled, axis=0), len(parts))
    ]
    return pa.record_batch(
        {"bucket": list(indices_by_bucket), "run": parts, "settled": span_chunks}
    )


def _merge_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Suffix], np.ndarray]]:
    """Yield the id, merged run and known duplicate spans of each bucket."""
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for bucket, bucket_rows in groupby(rows, key=lambda row: row[0].as_py()):
        _, parts, span_chunks = zip(*bucket_rows, strict=True)
        known_spans = np.frombuffer(
            b"".join(chunk.as_py() for chunk in span_chunks), "<i8"
        ).reshape(-1, 4)
        yield bucket, merge_runs(
            [decode_run(part.as_py()) for part in parts]
        ), known_spans


def _merge_and_repartition(
    batches: Iterator[pa.RecordBatch], modulus: int
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's parts into one deduplicated run, then partition it by the next digit of the bucket id."""
    for bucket, merged_run, known_spans in _merge_buckets(batches):
        locations, duplicate_spans = {}, set()
        for _, suffix, context, location in merged_run:
            if (
                first_location := locations.setdefault((suffix, context), location)
            ) is not location:
                for doc, digest, position, _ in (first_location, location):
                    duplicate_spans.add(
                        (doc, digest, position - len(context), position + len(suffix))
                    )
        spans = np.vstack([known_spans, np.fromiter(duplicate_spans, _SPAN_DTYPE)])
        yield _partition_run(
            list(locations), np.array(list(locations.values())), spans, bucket, modulus
        )


def _find_spans_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for _, merged_run, known_spans in _merge_buckets(batches):
        spans = np.vstack(
            [
                known_spans,
                np.fromiter(_find_spans_in_run(merged_run, length), _SPAN_DTYPE),
            ]
        )
        yield pa.record_batch(list(spans.T), names=_SPAN_COLUMNS)


def _find_spans_in_run(
    merged_run: Iterable[Suffix], length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield duplicate spans for each group of consecutive suffixes that start with the same anchor."""
    ngram_size, group = max(1, length // 5), []
    for suffix in merged_run:
        if suffix[0] < ngram_size:
            if len(group) > 1:
                yield from _find_spans_in_group(group, length)
            group = []
        group.append(suffix)
    yield from _find_spans_in_group(group, length)


def _find_spans_in_group(
    group: list[Suffix], length: int
) -> Iterator[tuple[int, int, int, int]]:
    """For each suffix in a group, yield the span covered by its matches of at least `length` bytes, if any.

    Adjacent ranges of suffixes are merged in descending order of longest common prefix (LCP). Each range stays sorted
    by reversed context, so an entry's best matches are its neighbours and no other pairs need to be compared.
    """
    extents: dict[int, tuple[int, int]] = {}
    by_context = [[(context[::-1], i)] for i, (_, _, context, _) in enumerate(group)]
    other_endpoint = list(range(len(group)))
    for lcp, boundary in sorted(
        ((group[boundary][0], boundary) for boundary in range(1, len(group))),
        reverse=True,
    ):
        first = other_endpoint[boundary - 1]
        last = other_endpoint[boundary]
        smaller, larger = sorted((by_context[first], by_context[boundary]), key=len)
        # The LCP never increases, so a context too short to complete a window now can be dropped permanently.
        for entry in (entry for entry in smaller if len(entry[0]) + lcp >= length):
            insert_pos = bisect(larger, entry)
            for neighbour in larger[max(insert_pos - 1, 0) : insert_pos + 1]:
                context_lcp = common_prefix_length(entry[0], neighbour[0])
                for i in (
                    (entry[1], neighbour[1]) if context_lcp + lcp >= length else ()
                ):
                    best_context_lcp, best_lcp = extents.get(i, (context_lcp, lcp))
                    extents[i] = max(context_lcp, best_context_lcp), best_lcp
            larger.insert(insert_pos, entry)
        by_context[first], by_context[boundary] = larger, []
        other_endpoint[first], other_endpoint[last] = last, first
    for i, (context_lcp, lcp) in extents.items():
        doc, digest, position, _ = group[i][3]
        yield doc, digest, position - context_lcp, position + lcp


def _merge_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted `spans` array per document `key`."""
    doc_window = Window.partitionBy("doc", "digest").orderBy("start")
    is_span_start = coalesce(
        col("start") > F.max("end").over(before(doc_window)), lit(True)
    )
    numbered = duplicate_spans.withColumn("opens", is_span_start).withColumn(
        "span", count_if("opens").over(doc_window)
    )
    spans = numbered.groupBy("doc", "digest", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    doc_spans = spans.groupBy("doc", "digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return doc_spans.select(struct("doc", "digest").alias("key"), "spans")


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `content`. Spans must be sorted and disjoint."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], F.length(content).cast("bigint"))

    def concat_remaining(data: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    # Bind the text to a lambda variable so it is cast to binary once rather than once per segment.
    return transform(array(content), concat_remaining)[0]
