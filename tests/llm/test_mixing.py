from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    split_into_words,
)
from tickerlake.llm import frames, mixing, queries


def expected_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute the target sizes for the default mix by capping one source at a time."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not sources_over_cap:
            return targets | allocations
        targets[sources_over_cap[0]] = 2 * sizes[sources_over_cap[0]]
        del weights[sources_over_cap[0]]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 55, "é": 200, "\uffff": 0, "😀": 30, None: 100}
    docs = make_documents_df(
        spark, ["w " * size or None for size in sizes.values()], source=list(sizes)
    )
    rates = {
        row.source: row
        for row in queries.compute_default_sampling_rates(docs).collect()
    }
    assert [rates[name].weight for name in sizes] == [5, 2, 1, 5, 2, 1]
    assert [rates[name].target for name in sizes] == [20, 110, 202.5, 0, 60, 200]
    assert [rates[name].rate for name in sizes] == [2, 2, 1.0125, 0, 2, 2]


def test_rates_are_capped_when_target_is_unreachable(spark):
    sizes_df = mixing.compute_source_sizes(
        make_documents_df(spark, ["a b", "c", "d"], source=["x", "y", "z"])
    )
    rates_df = mixing.compute_sampling_rates(
        mixing.with_weights(sizes_df, {"x": 1, "y": 9}), total_share=50, max_rate=3
    )
    assert {row.source: row.rate for row in rates_df.collect()} == {
        "x": 3,
        "y": 3,
        "z": 0,
    }


def test_copy_counts_match_sampling_rates_regardless_of_query_plan(spark, monkeypatch):
    sources = ["hot"] * 4_000 + [None] * 2_000
    docs = make_documents_df(spark, ["a b"] * len(sources), source=sources)
    rates_df = mixing.compute_sampling_rates(
        mixing.with_weights(mixing.compute_source_sizes(docs), {"hot": 1}, default=4)
    )
    copy_counts = Counter(
        (row.source, row.doc_id) for row in mixing.mix(docs, rates_df).collect()
    )
    for source, expected_copies, expected_words in (
        ("hot", {1}, 2_400),
        (None, {2, 3}, 9_600),
    ):
        copies = [count for (name, _), count in copy_counts.items() if name == source]
        assert set(copies) == expected_copies and 2 * sum(copies) == pytest.approx(
            expected_words, rel=0.08
        )

    assert (
        Counter(
            (row.source, row.doc_id)
            for row in mixing.mix(docs, rates_df, seed=1).collect()
        )
        != copy_counts
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert (
        Counter(
            (row.source, row.doc_id)
            for row in mixing.mix(docs.repartition(7), rates_df).collect()
        )
        == copy_counts
    )


def test_edge_case_rows_are_upsampled_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "twin", "twin"]
    extra_columns = make_conflicting_columns(
        len(texts), "source rate copies row found col"
    )
    docs = make_documents_df(spark, texts, doc_id=[None] * len(texts), **extra_columns)
    sizes_df = mixing.compute_source_sizes(docs)
    assert sizes_df.first().source_size == sum(
        len(split_into_words(text)) for text in texts
    )
    mixed_df = mixing.mix(
        docs,
        mixing.compute_sampling_rates(
            mixing.with_weights(sizes_df, {"mine": 1}), total_share=2
        ),
    )
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == Counter(
        docs.collect() * 2
    )


def test_handles_empty_table(spark):
    docs = make_documents_df(spark, [], source=[])
    assert (
        mixing.mix(docs, queries.compute_default_sampling_rates(docs)).collect() == []
    )


def test_query_matches_brute_force_without_python_udfs(spark, sample_tables):
    docs = (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_into_words(doc["text"]))
    targets = expected_mix_targets(sizes)
    result_df = queries.source_mix(spark, sample_tables)
    for row, doc in zip(collect_sorted_by_id(result_df), docs, strict=True):
        assert row[1:4] == (
            len(split_into_words(doc["text"])),
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
        assert (
            row.taken == row.size * row.copies <= 2 * row.size
            and abs(row.copies - row.rate) < 1
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
