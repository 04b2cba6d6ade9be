import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tests.metrics import counted
from tickerlake.llm import queries, suffix_dedup
from tickerlake.llm.suffix_dedup import remove_duplicate_substrings
from tickerlake.llm.suffix_runs import decode_run, encode_run, merge_runs


def brute_force_deduplicate(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every window of `length` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def extract_spans_and_kept_bytes(rows) -> list[tuple[list[tuple[int, int]], bytes]]:
    return [
        ([tuple(span) for span in row.spans], bytes(row.kept_bytes)) for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=24).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_front_coded_runs_merge_in_sorted_order_with_lcp_lengths(runs):
    locations = [
        np.array([[run_index, -i, 2**40, 0] for i in range(len(run))])
        for run_index, run in enumerate(runs)
    ]
    encoded_runs = [
        encode_run(sorted(run), [text[::-1] for text in sorted(run)], run_locations)
        for run, run_locations in zip(runs, locations)
    ]
    merged = list(merge_runs([decode_run(run) for run in encoded_runs]))

    expected = sorted(text for run in runs for text in run)
    assert [suffix for _, suffix, _, _ in merged] == expected
    prefixes = map(os.path.commonprefix, zip([b"", *expected], expected))
    assert [lcp_length for lcp_length, *_ in merged] == list(map(len, prefixes))
    for _, suffix, context, (run_index, negated_index, position, _) in merged:
        assert (suffix, context, position) == (
            sorted(runs[run_index])[-negated_index],
            suffix[::-1],
            2**40,
        )


def test_duplicates_require_min_length_and_do_not_span_documents(spark):
    passage = generate_prose(1, 200)
    texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[300:499]}>",
        f"({passage[300:499]})",
        passage[600:750],
        passage[750:900],
        passage[600:900],
        "é" * 101,
        "x" * 200,
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(make_documents_df(spark, texts, partitions=1))
    )
    assert [row.kept_text for row in rows] == ["<>", "()", *texts[2:7], "", texts[8]]
    assert extract_spans_and_kept_bytes(rows) == brute_force_deduplicate(texts, 200)


@pytest.mark.parametrize("max_parts", [4_096, 3], ids=["in one step", "in several"])
@pytest.mark.parametrize(
    ("length", "max_group"),
    [(200, 20_000), (200, 0), (17, 20_000), (17, 64), (2, 20_000)],
)
def test_overlapping_duplicates_match_brute_force_across_plans(
    spark, monkeypatch, length, max_group, max_parts
):
    monkeypatch.setattr(suffix_dedup, "MAX_PARTS", max_parts)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_GROWTH", 1)
    monkeypatch.setattr(suffix_dedup, "SAMPLE_STEP", 2)
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", 10_000)
    rng = random.Random(length)
    source = (
        generate_prose(2, 1_500)
        if length == 200
        else "".join(rng.choices("abé", k=4_000))
    )
    spliced_texts = [
        "".join(
            source[
                (start := rng.randrange(len(source))) : start
                + rng.randrange(2 * length)
            ]
            + "#"
            for _ in range(4)
        )
        for _ in range(60)
    ]
    long_text = generate_prose(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *spliced_texts,
        spliced_texts[0],
        long_text + long_text[65_400:65_800],
        "ab" * 40_000,
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(make_documents_df(spark, texts), length, max_group)
    )
    assert extract_spans_and_kept_bytes(rows) == brute_force_deduplicate(texts, length)


@pytest.mark.parametrize(
    ("gigabytes", "steps"),
    [(0.02, 1), (20, 1), (70, 1), (80, 2), (100_000, 2), (1_000_000, 3)],
)
def test_buckets_grow_up_to_limit_before_adding_radix_pass(gigabytes, steps):
    target_buckets = gigabytes * 1e9 / suffix_dedup.BUCKET_BYTES
    radix, n_digits = suffix_dedup._choose_bucket_radix(target_buckets)
    assert n_digits == steps and radix <= suffix_dedup.MAX_PARTS
    assert target_buckets / radix**n_digits <= suffix_dedup.MAX_BUCKET_GROWTH


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    shared_text = generate_prose(4, 60)
    texts = [
        generate_prose(5, 50) + shared_text,
        generate_prose(6, 90),
        shared_text + generate_prose(7, 50),
        generate_prose(8, 80),
        generate_prose(9, 70),
        generate_prose(9, 70),
    ]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[None, None, 1, 1, 2, 2],
        **make_conflicting_columns(6, "key found doc start spans"),
    )
    rows = sorted(
        remove_duplicate_substrings(docs).collect(),
        key=lambda row: texts.index(row.text),
    )
    assert extract_spans_and_kept_bytes(rows) == brute_force_deduplicate(texts, 200)
    assert {(row.key, row.found, row.doc, row.start) for row in rows} == {("mine",) * 4}


def test_spans_of_identical_rows_are_combined_before_shuffle(spark):
    texts = [generate_prose(10, 60)] * 3_000
    with counted(spark, "MapInArrow", "number of output rows") as row_counts:
        rows = remove_duplicate_substrings(
            make_documents_df(spark, texts, doc_id=[7] * len(texts))
        ).collect()
    assert extract_spans_and_kept_bytes(rows) == brute_force_deduplicate(texts, 200)
    assert max(count.rows for count in row_counts) < 300


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    texts = (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, brute_force_deduplicate(texts, 200))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, sample_tables))
    ] == expected
