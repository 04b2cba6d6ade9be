"""Input table definitions for a corpus directory."""

from tickerlake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "bigint"})
BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
