import random

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
    split_into_words,
)
from tickerlake.llm import queries, simhash
from tickerlake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tickerlake.llm.tables import DOCUMENTS


def fingerprint(text: str | None) -> int:
    words = split_into_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_component_labels(nodes: list, has_edge) -> list[int]:
    labels = list(range(len(nodes)))
    for j in range(len(nodes)):
        for i in range(j):
            if labels[i] != labels[j] and has_edge(nodes[i], nodes[j]):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def are_close(first: int, second: int) -> bool:
    return ((first ^ second) % 2**64).bit_count() <= 4


@pytest.mark.parametrize(
    ("tile_size", "cell_size", "max_cell_size"),
    [(1024, 128, 999), (8, 128, 999), (1024, 1e-5, 999), (1024, 128, 8)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, monkeypatch, tile_size, cell_size, max_cell_size
):
    monkeypatch.setattr(simhash, "CELL_SIZE", cell_size)
    monkeypatch.setattr(simhash, "MAX_CELL_SIZE", max_cell_size)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = {
        frozenset(row)
        for row in find_near_duplicate_edges(
            fingerprints_df, tile_size=tile_size
        ).collect()
    }
    assert brute_force_component_labels(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == brute_force_component_labels(fingerprints, are_close)


def test_groups_match_brute_force(spark, as_if_large):
    words = generate_prose(1, 600).split()
    sliding_windows = [
        " ".join(words[start : start + 400]) for start in range(0, 200, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sliding_windows,
        *[generate_prose(2, 40)] * 50,
        generate_prose(2, 40).upper(),
    ]
    texts += ["a b c d", "a b c d e", generate_prose(3, 40_000)]
    expected = list(map(fingerprint, texts))
    rows = collect_sorted_by_id(near_duplicate_groups(make_documents_df(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == brute_force_component_labels(
        expected, are_close
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_prose(seed, 60) for seed in range(4))
    rows = [
        (None, text_a),
        (7, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (7, text_c),
        (3, text_d),
        (3, text_d),
    ]
    ids, texts = zip(*rows, (5, None), (6, ""))
    docs = make_documents_df(
        spark,
        list(texts),
        doc_id=ids,
        **make_conflicting_columns(10, "key copy fingerprint leader"),
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert len(deduplicated_rows) == 5 and {row[2:] for row in deduplicated_rows} == {
        ("mine",) * 4
    }
    assert {row[:2] for row in deduplicated_rows} == {
        (7, text_a),
        (None, text_b),
        (7, text_c),
        (3, text_d),
        (5, None),
    }


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    expected = [
        fingerprint(row.text)
        for row in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    ]
    rows = collect_sorted_by_id(queries.simhash_groups(spark, sample_tables))
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == brute_force_component_labels(
        expected, are_close
    )
