"""Mixing sources to target weights by repeating and thinning out their documents, with built-in functions only.

    sizes = source_sizes(docs)
    rates = repetition_rates(with_weights(sizes, {"books": 3, "web": 1}), total_share=1.5, max_rate=2)
    mixed = mix(docs, rates)

Sizes are counted in the words of whole texts, none for a null or empty one, which is still repeated with its source.
The documents without a source form a source of their own. An empty table has no sources and gives an empty mix.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickerlake.llm.frames import skew_safe_join, unique_column_name
from tickerlake.llm.words import WORD_PATTERN
from tickerlake.operators.ranking import with_row_number
from tickerlake.sources.workspace import materialize


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Each `source` with the `source_size` of all its rows, repeated ones included."""
    return materialize(
        docs.groupBy("source").agg(F.sum(word_count(col("text"))).alias("source_size"))
    )


def with_weights(
    sizes: DataFrame, weights: Mapping[str, float], default: float = 0.0
) -> DataFrame:
    """Add each source's `weight` by its name."""
    named = create_map(
        *(
            lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        )
    )
    return sizes.withColumn(
        "weight", coalesce(try_element_at(named, "source"), lit(float(default)))
    )


def with_cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a `weight` from a repeating cycle to the sources in the order of their code points, null last."""
    ordered = with_row_number(
        sizes.withColumn("unnamed", col("source").isNull()),
        ["unnamed", "source"],
        "place",
    )
    weight = array(*(lit(float(weight)) for weight in cycle))[
        (col("place") - 1) % len(cycle)
    ]
    return ordered.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    weighted: DataFrame, total_share: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add each source's `target` in words, and the `rate` at which its documents are repeated to reach it.

    The sources share `total_share` times their joint size by weight. No target exceeds `max_rate` times its source's
    size; the excess is shared among the others until none does. If all are capped the mix stays smaller than asked
    for. A source without words or weight has rate 0.
    """
    if total_share < 0 or max_rate < 0:
        raise ValueError("total_share and max_rate must not be negative")
    weight = col("weight")
    cap = col("source_size") * float(max_rate)
    sources = materialize(weighted.withColumn("weight", greatest(weight, lit(0.0))))
    # The level is the words per unit of weight. It rises with each source that is capped, until no further one is.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        size, taken, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        raised = (total_share * size - taken) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    targets = sources.withColumn("target", least(cap, weight * level))
    return targets.withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the columns of `rates` and each document's number of `copies`, in place of any columns with these names.

    A document gets the whole part of its source's rate, and one more copy with the fraction as its probability. The
    draw is a hash of `seed` and `doc_id`, or of the text where there is no id, so reruns, retried tasks and repeated
    rows all agree. Documents of a source that `rates` lacks are left out.
    """
    identity = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    draw = shiftrightunsigned(identity, 11) / float(2**53)
    size = rates.agg(
        F.sum(coalesce(octet_length("source"), lit(0)) + 16 * len(rates.columns))
    ).first()[0]
    rated = skew_safe_join(docs, rates, "source", identity, size or 0)
    return rated.withColumn(
        "copies", floor("rate") + (draw < col("rate") % 1).cast("bigint")
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of `docs`, with its columns unchanged, as many times as `with_copies` gives it."""
    row = unique_column_name(docs, "row")
    packed = docs.select(struct("*").alias(row), "doc_id", "text", "source")
    copies = with_copy_counts(packed, rates.select("source", "rate"), seed)
    return copies.select(
        row, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select(f"{row}.*")
