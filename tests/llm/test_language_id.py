import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tickerlake.llm import queries
from tickerlake.llm.language_id import identify_languages, learn_profiles

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ta re mi so la", "bb": "ta re kö gru sz", "cc": "mi la où é gru"}


def features(word: str, n: int) -> list[str]:
    return (
        [f" {word} "[start : start + n] for start in range(len(word) + 3 - n)]
        if n
        else [word]
    )


def brute_force_predict_language(
    train_texts: dict[str, str], text: str
) -> tuple[str, float]:
    counts = {
        n: {
            lang: Counter(f for word in lang_text.split() for f in features(word, n))
            for lang, lang_text in train_texts.items()
        }
        for n in (0, 4, 3, 2, 1)
    }
    unseen_prob = len(train_texts) / 1e7
    log_scores = dict.fromkeys(train_texts, 0.0)
    for word in text.split():
        for n, counts_by_lang in counts.items():
            if known_features := [
                f
                for f in features(word, n)
                if any(f in lang_counts for lang_counts in counts_by_lang.values())
            ]:
                for lang, lang_counts in counts_by_lang.items():
                    log_scores[lang] += sum(
                        math.log10(lang_counts[f] / lang_counts.total() or unseen_prob)
                        for f in known_features
                    ) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        10 ** ((score - log_scores[best_lang]) / math.sqrt(len(text.split())))
        for score in log_scores.values()
    )


def test_backoff_matches_brute_force(spark):
    train_texts = {
        lang: generate_prose(1, 150, syllables) for lang, syllables in SYLLABLES.items()
    }
    profiles = learn_profiles(
        make_documents_df(spark, list(train_texts.values()), lang=list(train_texts))
    )
    texts = [
        generate_prose(seed, 1 + seed % 5, "ta re mi kö où gru x ж")
        for seed in range(60)
    ] + ["ж", "tx"]
    for row in collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), profiles)
    ):
        lang, score = brute_force_predict_language(train_texts, row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_known_word_takes_precedence_over_character_ngrams(spark):
    docs = make_documents_df(
        spark, ["abab " + "xyz " * 50, "ababa baba abba " * 20], lang=["rare", "alike"]
    )
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_df(spark, ["ABAB!", "ababab"]), learn_profiles(docs)
        )
    )
    assert [row.lang_pred for row in rows] == ["rare", "alike"]


def test_handles_edge_case_rows(spark):
    labels = ["b", "b", "a", "c", None, "d", "e"]
    train_df = make_documents_df(
        spark, ["uno", "uno", "uno", "dos", "tres", None, "12"], lang=labels
    )
    texts = [None, "", "12 + 3 \u0301 😀", "uno", "7 " * 300_000 + "dos", "d" * 300_000]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[None, 1, 1, 2, 3, 4],
        **make_conflicting_columns(6, "lang fields score"),
    )
    rows = collect_sorted_by_id(identify_languages(docs, learn_profiles(train_df)))
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "a", "c", "c"]
    assert [row.score for row in rows[:4]] == pytest.approx([0, 0, 0, 0.5], abs=1e-5)
    assert {(row.lang, row.fields) for row in rows} == {("mine", "mine")}


def test_handles_empty_tables(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    profiles = learn_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(make_documents_df(spark, ["word"]), profiles).first()[
        2:
    ] == ("und", 0)


def test_profiles_respect_max_features(spark):
    docs = make_documents_df(
        spark,
        [generate_prose(1, 5_000, syllables) for syllables in SYLLABLES.values()],
        lang=list(SYLLABLES),
    )
    feature_counts = Counter(
        row.n for row in learn_profiles(docs, max_features=90).collect()
    )
    assert 0 < max(feature_counts.values()) <= 90


def test_held_out_accuracy(spark, data_root):
    labels = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(
        queries.document_languages(spark, str(data_root / "sf0.01"))
    )
    is_correct = [
        row.lang_pred == lang
        for row, lang in zip(rows, labels, strict=True)
        if row.held_out
    ]
    assert 250 < len(is_correct) < 420 and sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)
