import random
import re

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
from tickerlake.llm import decontamination, frames, queries
from tickerlake.llm.decontamination import decontaminate, find_contamination
from tickerlake.llm.tiling import greedy_string_tiling


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for p, t in (
            (p, t)
            for p in range(len(pattern))
            for t in range(len(text))
            if pattern[p] == text[t]
        ):
            length = 0
            while (
                p + length < len(pattern)
                and t + length < len(text)
                and pattern[p + length] == text[t + length]
            ):
                length += 1
            longest_match = (
                (p, t, length) if length > longest_match[2] else longest_match
            )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[p : p + length], text[t : t + length] = [object()] * length, [
            object()
        ] * length


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(
        spark, texts, doc_id=ids or range(len(texts))
    ).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.lists(st.integers(0, 60), max_size=8),
    st.integers(1, 20),
)
def test_karp_rabin_greedy_tiling_matches_brute_force(pattern, cut_points, min_match):
    text = [
        token
        for start, end in zip(cut_points, cut_points[1:])
        for token in pattern[min(start, end) : max(start, end)]
    ]
    assert greedy_string_tiling(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_detects_reordered_reformatted_and_partial_items(spark):
    item = [f"w{i}" for i in range(20)]
    parts = [" ".join(item[start : start + 5]) for start in (0, 5, 10, 15)]
    texts = [
        f"{generate_prose(1, 50_000)} {' '.join(item)}",
        " and then ".join(reversed(parts)),
        ",\n".join(item).upper(),
        f"{parts[2]} only {parts[0]}",
        " ".join(item[:9]),
        " ".join([parts[0]] * 10),
        " x ".join(" ".join(item[start : start + 3]) for start in range(0, 20, 3)),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, [" ".join(item), None, "", "Two words"]),
        )
    )
    assert [row.coverage for row in rows] == [1, 1, 1, 0.5] + [0] * (len(texts) - 4)
    assert [row.contaminated for row in rows] == [True] * 4 + [False] * (len(texts) - 4)
    assert rows[0].tiles == [(0, 50_000, 20)]
    assert rows[1].tiles == [(0, 21, 5), (5, 14, 5), (10, 7, 5), (15, 0, 5)]


@pytest.mark.parametrize("is_large", [False, True])
def test_templated_items_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 8)
    rng = random.Random(1)
    items = [
        f"which of the following is true {generate_prose(seed, rng.randint(2, 14))}".split()
        for seed in range(30)
    ]
    texts = [
        [
            word
            for item in rng.choices(items, k=3)
            for word in item[rng.randrange(8) : rng.randrange(4, 20)]
        ]
        for _ in range(60)
    ]
    docs = make_documents_df(spark, list(map(" ".join, texts)))
    contamination_df = find_contamination(
        docs, make_benchmark_df(spark, list(map(" ".join, items)))
    )
    for row, text in zip(collect_sorted_by_id(contamination_df), texts, strict=True):
        coverages = [
            sum(tile[2] for tile in brute_force_tiles(item, text, 4)) / len(item)
            for item in items
        ]
        best_match = (
            (coverages.index(max(coverages)), max(coverages))
            if max(coverages) >= 0.5
            else (None, 0)
        )
        assert (row.n_items, row.item_id, row.coverage) == (
            sum(coverage >= 0.5 for coverage in coverages),
            *best_match,
        )


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    item = "東京は日本の首都です"
    clean = generate_prose(2, 30)
    texts = [f"答え:{item}。", clean, item, item, clean, None]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[None, None, 1, 1, 1, 2],
        **make_conflicting_columns(6, "key row contaminated item_id"),
    )
    benchmark_df = make_benchmark_df(spark, [item, item], ids=[None, None])
    assert sorted(
        row.n_items for row in find_contamination(docs, benchmark_df).collect()
    ) == [0, 0, 0, 1, 1, 1]
    clean_rows = collect_sorted_by_id(decontaminate(docs, benchmark_df))
    assert clean_rows == [
        (doc_id, text, *["mine"] * 4)
        for doc_id, text in [(None, clean), (1, clean), (2, None)]
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [generate_prose(1, 9)]),
        ).collect()
        == []
    )
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_tables):
    def read_normalized_texts(table_name: str) -> list[str]:
        texts = pq.read_table(f"{sample_tables}/{table_name}.parquet")[
            "text"
        ].to_pylist()
        return [" ".join(re.findall(r"\w+", text.lower())) for text in texts]

    items = read_normalized_texts("benchmark")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]
    assert any(expected)
    assert [
        row.contaminated
        for row in collect_sorted_by_id(
            queries.benchmark_contamination(spark, sample_tables)
        )
    ] == expected
