import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_conflicting_columns,
    make_documents_df,
    generate_prose,
    generate_edge_case_text,
)
from tickerlake.llm import queries
from tickerlake.llm.tables import DOCUMENTS
from tickerlake.llm.token_trees import apply_edits, count_tokens, with_edits

EDIT_COLUMNS = "doc_id bigint, start bigint, length bigint, replacement string"


def assert_tree_sums_consistent(row) -> None:
    assert (row.tree_chars[1], row.tree_tokens[1]) == (
        len(row.text or ""),
        row.n_tokens,
    )
    for sums in (row.tree_chars, row.tree_tokens):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_counts_tokens_for_edge_case_rows(spark, encode):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "x" * 5_000, "twin", "twin"]
    docs = make_documents_df(
        spark,
        texts,
        doc_id=[None] * len(texts),
        **make_conflicting_columns(len(texts), "fields n_tokens"),
    )
    rows = count_tokens(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.fields) == (len(encode(row.text)), "mine")
        assert_tree_sums_consistent(row)


def test_stored_trees_stay_consistent_across_edit_batches(spark, tmp_path, encode):
    rng = random.Random(1)
    texts = [generate_edge_case_text(rng, rng.choice([3, 300])) for _ in range(400)]
    counts_df = count_tokens(make_documents_df(spark, texts))
    for batch in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            boundaries = sorted(
                rng.sample(
                    range(len(text) + 2), min(2 * rng.randrange(5), len(text) + 2)
                ),
                reverse=True,
            )
            for limit, start in zip(boundaries[::2], boundaries[1::2]):
                length = min(limit - 1 - start, rng.choice([0, 2, 999]))
                replacement = generate_edge_case_text(rng, rng.choice([2, 3, 200]))
                edits.append((doc_id, start, length, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :]
                )
        apply_edits(
            with_edits(counts_df, spark.createDataFrame(edits, EDIT_COLUMNS))
        ).write.parquet(f"{tmp_path}/{batch}")
        counts_df = spark.read.parquet(f"{tmp_path}/{batch}")
        for row, text in zip(collect_sorted_by_id(counts_df), texts, strict=True):
            assert (row.text, row.n_tokens) == (text, len(encode(text)))
            assert_tree_sums_consistent(row)


def test_token_count_is_correct_after_edit_at_every_offset(spark, encode):
    text = "we'll see  \n the end<|endoftext|> of it's 12 34 " * 4
    edits = [
        (offset, *change)
        for offset in range(len(text))
        for change in ((1, ""), (0, " "), (1, "\n"), (0, "s"))
    ]
    edits_df = spark.createDataFrame(
        [(doc_id, *edit) for doc_id, edit in enumerate(edits)], EDIT_COLUMNS
    )
    for row in apply_edits(
        with_edits(
            count_tokens(make_documents_df(spark, [text] * len(edits))), edits_df
        )
    ).collect():
        assert row.n_tokens == len(encode(row.text))


def test_applies_edge_case_edits_with_limited_reencoding(spark, encode):
    long_text = generate_prose(1, 50_000)
    edits = [
        (0, 1, 3, "X"),
        (0, 2, 3, "Y"),
        (1, -5, 6, None),
        (1, 99, None, "!"),
        (1, None, 2, "?"),
        (2, 0, 4, "new"),
    ]
    edits += [(4, 100_000, 1, "ab"), (77, 0, 0, "lost")]
    counts_df = count_tokens(
        make_documents_df(spark, ["abcdef", "abcdef", None, "as it was", long_text])
    )
    rows = collect_sorted_by_id(
        apply_edits(with_edits(counts_df, spark.createDataFrame(edits, EDIT_COLUMNS)))
    )
    assert [row.text for row in rows[:4]] == ["aXYf", "bcdef!", "new", "as it was"]
    assert rows[4].text == f"{long_text[:100_000]}ab{long_text[100_001:]}"
    assert [row.n_tokens for row in rows] == [len(encode(row.text)) for row in rows]
    assert rows[3].reencoded_chars == 0 and rows[4].reencoded_chars < 200


def test_empty_tables(spark):
    counts_df = count_tokens(make_documents_df(spark, []))
    assert (
        apply_edits(
            with_edits(counts_df, spark.createDataFrame([], EDIT_COLUMNS))
        ).collect()
        == []
    )


def test_query_matches_tokenizer(spark, sample_tables, encode):
    expected = [
        (doc.doc_id, len(encode(doc.text)))
        for doc in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    ]
    assert collect_sorted_by_id(queries.token_counts(spark, sample_tables)) == expected
