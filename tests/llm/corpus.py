"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Synthetic texts with unusual whitespace, casing and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "ÉTÉ İstanbul ẞ naïve 日本語 😀 a\u00a0b c\u2003d e\x1cf \x00 g\x85h",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "12 34 ### | <> && 56",
    "ha " * 400,
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(
    seed: int, length: int, syllables: str = "ta re mi so lan ker dou pin vel az"
) -> str:
    """Generate a text of `length` random synthetic words."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(length)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], partitions: int = 3, **columns: list
) -> DataFrame:
    """Build a documents DataFrame, with IDs starting at 0 unless `doc_id` is given. All other columns are strings."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, **string_columns})
    ).repartition(partitions)


def make_conflicting_columns(num_rows: int, column_names: str) -> dict[str, list[str]]:
    """Build extra columns whose names collide with those an operator uses internally."""
    return {name: ["mine"] * num_rows for name in column_names.split()}


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def generate_edge_case_text(rng: random.Random, max_parts: int) -> str:
    """Generate a random text with many context-dependent token boundaries."""
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x85",
        "'",
        "'s",
        "'ll",
    ]
    parts += ["l", "the", "ing", "A", "é", "日", "😀", "1", "23", ".", "!?"]
    parts += ["<|endoftext|>", "<|", "|>", "\u0301", "\x00"]
    return "".join(rng.choices(parts, k=rng.randrange(max_parts)))
