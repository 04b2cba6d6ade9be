import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
    split_into_words,
)
from tickerlake.llm import lm_scoring, queries
from tickerlake.llm.lm_scoring import END_TOKEN, score_documents, train_language_model
from tickerlake.llm.maxent import NUM_SYMBOLS, MaxEnt
from tickerlake.llm.tables import DOCUMENTS


def reference_tokenize(text: str | None) -> list[str]:
    return [*split_into_words(ascii_lower(text)), END_TOKEN]


def expected_base_score(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(1)
    masses = rng.integers(1, 100, 3_000)
    model = MaxEnt.untrained(masses, hash_bits=8)
    candidate_trigrams = np.column_stack(
        [np.full(NUM_SYMBOLS, 5), np.full(NUM_SYMBOLS, 9), np.arange(NUM_SYMBOLS)]
    ).ravel()
    offsets = np.arange(0, len(candidate_trigrams) + 1, 3)
    untrained_probs = model.scorer()(candidate_trigrams, offsets)[2::3]
    assert untrained_probs[:3_000] == pytest.approx(masses / masses.sum(), rel=1e-4)
    model.train(rng.integers(0, 300, 20_000), np.array([0, 20_000]), 0.3)
    assert model.scorer()(candidate_trigrams, offsets)[2::3].sum() == pytest.approx(
        1, rel=1e-4
    )


def test_learns_skip_gram_dependencies(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_FAN_IN", 2)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_TASK", 20_000)
    rng = random.Random(1)

    def generate_text(shift: int) -> str:
        pair_ids = rng.choices(range(8), k=50)
        return " ".join(
            f"open{pair_id} fill{rng.randrange(500)} close{(pair_id + shift) % 8}"
            for pair_id in pair_ids
        )

    model = train_language_model(
        make_documents_df(spark, [generate_text(0) for _ in range(900)]), hash_bits=14
    )
    matched, mismatched = collect_sorted_by_id(
        score_documents(
            make_documents_df(spark, [generate_text(0), generate_text(1)]), model
        )
    )
    assert (
        matched.score > mismatched.score + 25
        and matched.score > matched.base_score + 50
    )


def test_scores_match_per_token_sum_with_tail_vocabulary_join(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        "x" * 100,
        "twin",
        "twin",
    ]
    model = train_language_model(
        make_documents_df(spark, train_texts, doc_id=[None] * len(train_texts)),
        hash_bits=10,
        head_size=20,
    )
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    texts = [*train_texts, "never seen", generate_prose(2, 300)]
    docs = make_documents_df(
        spark, texts, **make_conflicting_columns(len(texts), "row sums count score")
    )
    rows = collect_sorted_by_id(score_documents(docs.union(docs), model))
    assert rows[::2] == [pytest.approx(row) for row in rows[1::2]]
    for row, text in zip(rows[::2], texts, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_score(
            text, counts
        )
        symbols = model.vocabulary.symbols_of(pa.array(reference_tokenize(text)))
        within_symbol_probs = (
            np.array([counts[token] + 1 for token in reference_tokenize(text)])
            / model.vocabulary.masses[symbols]
        )
        log_probs = np.log(
            model.maxent.scorer()(symbols, np.array([0, len(symbols)]))
            * within_symbol_probs
        )
        assert row.score == pytest.approx(log_probs.sum() / math.log(10))

    known_symbols = model.vocabulary.symbols_of(pa.array(list(counts)))
    known_masses = np.bincount(
        known_symbols, np.add(list(counts.values()), 1), NUM_SYMBOLS
    )
    unseen_masses = (
        model.vocabulary.masses - known_masses[: len(model.vocabulary.masses)]
    )
    assert set(unseen_masses[model.vocabulary.own_symbols]) == {0}
    assert set(unseen_masses[model.vocabulary.ending_symbols]) == {1}


def test_frequent_long_word_is_counted_exactly_without_join(spark):
    frequent, rare, unseen = (f"{'é' * 5_000}{middle}{'z' * 5_000}" for middle in "abc")
    train_texts = [*[f"see {frequent}"] * 30, rare]
    model = train_language_model(
        make_documents_df(spark, train_texts), hash_bits=8, head_size=3
    )
    assert (
        list(model.vocabulary.head_counts) == [31, 30, 30]
        and model.vocabulary.head.nbytes < 200
    )
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    texts = [frequent, rare, unseen]
    rows = collect_sorted_by_id(score_documents(make_documents_df(spark, texts), model))
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        expected_base_score(text, counts) for text in texts
    ]


def test_handles_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []), hash_bits=8)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert score_documents(
        make_documents_df(spark, ["a b"]), model
    ).first() == pytest.approx((0, 3, 0, 0, 0, 1), abs=1e-6)


def test_query_outperforms_exact_unigram_baseline_on_held_out_documents(
    spark, sample_tables
):
    docs = collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    held_out_mask = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out_mask)
        if not is_held_out
        for token in reference_tokenize(doc.text)
    )
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_tables))
    assert [(row.held_out, row.train_tokens) for row in rows] == [
        (is_held_out, counts.total()) for is_held_out in held_out_mask
    ]
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        expected_base_score(doc.text, counts) for doc in docs
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
