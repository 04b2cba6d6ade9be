import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
    split_into_words,
)
from tickerlake.llm import queries
from tickerlake.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tickerlake.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)
from tickerlake.llm.tables import DOCUMENTS, LABELS


def brute_force(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def base_of(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab|é \n", k=rng.randrange(300))) for _ in range(100)),
        *map(
            " ".join,
            (
                unique_words[:49],
                unique_words[:50],
                unique_words[:45] + unique_words[:15],
                unique_words[:44] + unique_words[:15],
            ),
        ),
        generate_prose(1, 400_000),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, texts), DecisionList())
    )
    assert list(map(base_of, rows)) == list(map(brute_force, texts))
    assert [row.kept for row in rows[-5:]] == [False, True, True, False, True]


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    true_labels = (examples.a > 0.8) | ((examples.b <= 0.3) & (examples.c > 0.6))
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_decision_list(examples[:4_000], noisy_labels[:4_000]).rules
    predicted = np.any([rule.holds(examples[4_000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[4_000:]).mean() > 0.99
    assert [
        {condition.feature for condition in rule.conditions} for rule in rules[:2]
    ] == [{"a"}, {"b", "c"}]


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    examples = pd.DataFrame(rng.random((3_000, 4)), columns=list("abcd"))
    assert (
        learn_decision_list(examples, pd.Series(rng.random(3_000) < 0.2))
        == DecisionList()
    )


def test_first_match_returns_description_of_first_matching_rule(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 2), Condition("x", False, 3))),
            Rule((Condition("x", True, 1),)),
        )
    )
    matches = spark.range(1, 5).select(rules.first_match({"x": col("id")})).collect()
    assert [row[0] for row in matches] == [None, "x > 1", "x > 2 AND x <= 3", "x > 1"]


def test_handles_edge_case_rows_and_labels(spark):
    # Deliberately corrupted synthetic texts simulate low-quality documents.
    texts = [
        generate_prose(seed, 80).replace(" ", " | " if seed % 2 else " ")
        for seed in range(24)
    ] + [None]
    ids = [*range(20), None, None, 30, 30, 31]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=ids,
        **make_conflicting_columns(25, "counts quality is_poor kept"),
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(18)] + [
        (1, 1),
        (18, None),
        (None, 0),
        (99, 0),
        (31, 1),
    ]
    rules = learn_quality_rules(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    retained_rows = drop_low_quality(docs, rules).collect()
    assert sorted(row.text for row in retained_rows) == sorted(texts[:24:2])
    assert {row[2:] for row in retained_rows} == {("mine",) * 4}


def test_empty_tables(spark):
    labels = spark.createDataFrame([(0, 0)], "doc_id bigint, quality int")
    assert learn_quality_rules(make_documents_df(spark, []), labels) == DecisionList()
    assert (
        learn_quality_rules(
            make_documents_df(spark, [generate_prose(1, 80)]), labels.limit(0)
        )
        == DecisionList()
    )
    assert (
        apply_quality_rules(make_documents_df(spark, []), DecisionList()).collect()
        == []
    )


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        table.read(spark, str(data_root / "sf0.01")) for table in (DOCUMENTS, LABELS)
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    predictions = (
        apply_quality_rules(held_out_df, rules).filter("n_words >= 50").collect()
    )
    assert (
        rules.rules
        and sum(row.kept == (row.quality == 1) for row in predictions)
        / len(predictions)
        > 0.98
    )


def test_query_matches_brute_force(spark, sample_tables):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample_tables))
    assert list(map(base_of, rows)) == [
        brute_force(row.text)
        for row in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    ]
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )
