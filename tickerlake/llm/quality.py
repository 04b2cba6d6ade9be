"""Document quality filtering using two fixed base rules and a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tickerlake.llm.decision_lists import DecisionList, learn_decision_list
from tickerlake.llm.frames import unique_column_name
from tickerlake.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    features,
    text_counts,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> DecisionList:
    """Learn a decision list that identifies low-quality documents (`quality` is 0 in `labels`).

    Samples up to `max_examples` labelled documents by a hash of `doc_id`, then trains on those that pass the base
    rules. Null labels and labels with no matching document are ignored; conflicting labels resolve to the minimum.
    Returns an empty decision list unless both classes are present.
    """
    targets = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    sample = (
        targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("counts", text_counts())
    )
    counts = col("counts")
    featurized = labelled.withColumns(
        {**features(counts), "base_failed": _fails_base_rules(counts)}
    )
    examples = (
        featurized.orderBy(*sort_keys, counts)
        .select(*FEATURES, "is_poor", "base_failed")
        .limit(max_examples)
    )
    train_pdf = examples.toArrow().to_pandas().query("not base_failed")
    return learn_decision_list(train_pdf[list(FEATURES)], train_pdf["is_poor"])


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `text_counts` statistics and rule results to each row, overwriting columns with the same names.

    `base_failed` is true if the text is null, has fewer than 50 words, or has over half of its words in repeated
    sequences. `rejected_by` is the first matching learned rule. `kept` is true if neither rejects the document.
    Each row, including duplicates, is evaluated independently on its full text. Empty input returns no rows.
    """
    temp_col = unique_column_name(docs, "counts")
    counts = col(temp_col)
    new_columns = {
        name: counts[name] for name in COUNT_COLUMNS
    } | _build_verdict_columns(counts, rules)
    return (
        docs.withColumn(temp_col, text_counts()).withColumns(new_columns).drop(temp_col)
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, preserving the input schema."""
    temp_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(temp_col, text_counts())
        .filter(_build_verdict_columns(col(temp_col), rules)["kept"])
        .drop(temp_col)
    )


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _build_verdict_columns(counts: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(counts)
    matched_rule = rules.first_match(features(counts))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rejected_by": matched_rule,
    }
