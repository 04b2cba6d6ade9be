"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short runs of pre-tokens. Every node stores the character and token
counts of its subtree. An edit locates the affected leaves by character offset; only those leaves are re-encoded, and
only their ancestors are updated. The trees are ordinary columns, meant to be persisted with the texts between edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from tickerlake.llm.arrays import (
    iter_block_slices,
    get_bytes_and_offsets,
    build_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from tickerlake.llm.frames import unique_column_name, sanitize_text, with_struct_fields
from tickerlake.llm.pretokens import BOUNDARY_CONTEXT, PieceEncoder, broadcast_tokenizer

LEAF_BYTES = 64
EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

_TREE_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"


def count_tokens(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_tokens` for each full `text`, along with its segment tree as `tree_chars` and `tree_tokens`.

    Existing columns with these names are overwritten. No special tokens are added, so a null or empty text has 0
    tokens. Rows are counted independently, and no other column is read.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(tokenizer.value)
        for texts in batches:
            for block_slice in iter_block_slices(texts):
                trees = [
                    SegmentTree.over(leaves)
                    for leaves in _build_leaves(texts[block_slice], encoder)
                ]
                yield pa.record_batch(_build_tree_fields(trees)).to_struct_array()

    return with_struct_fields(
        docs_df, arrow_udf(build_trees, _TREE_SCHEMA)(sanitize_text())
    )


def with_edits(docs_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Collect the edits (`doc_id`, `start`, `length`, `replacement`) into an `edits` array on each document.

    Each array is sorted by these columns. Unmatched edits are ignored, and rows with the same id get the same edits.
    """
    temp_col = unique_column_name(docs_df, "found")
    sorted_edits = sort_array(
        collect_list(struct("start", "length", "replacement"))
    ).alias("edits")
    doc_edits_df = (
        edits_df.groupBy("doc_id")
        .agg(sorted_edits)
        .select(struct("doc_id", "edits").alias(temp_col))
    )
    joined_df = docs_df.join(
        doc_edits_df, col("doc_id") == col(temp_col)["doc_id"], "left"
    )
    return joined_df.withColumn("edits", col(temp_col)["edits"]).drop(temp_col)


def apply_edits(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Apply the `edits` column to rows from `count_tokens`, updating `text`, `n_tokens` and the segment tree.

    An edit replaces `length` characters at `start` with `replacement`. Offsets are zero-based and refer to the text
    before any of these edits. Edits are clamped to the text bounds, and overlapping edits delete each character once.
    Edits with the same start are applied in input order. A null length or replacement is treated as empty; null edits
    and edits with a null start are ignored. A null text is treated and returned as an empty string.

    `edits` is dropped, so the result can be edited again. `reencoded_chars` is the number of characters re-encoded.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = PieceEncoder(tokenizer.value)
        for columns in batches:
            for block_slice in iter_block_slices(columns[0]):
                yield _apply_edits_to_block(
                    *(column[block_slice] for column in columns), encoder
                )

    edit_udf = arrow_udf(
        edit_batches, f"text string, {_TREE_SCHEMA}, reencoded_chars bigint"
    )
    fields = edit_udf(
        sanitize_text(), "tree_chars", "tree_tokens", col("edits").cast(EDITS_TYPE)
    )
    return with_struct_fields(docs_df, fields).drop("edits")


@dataclass
class SegmentTree:
    """Character sums (row 0) and token sums (row 1). Node 1 is the root; node `n` has children `2n` and `2n + 1`."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.replace(0, width - 1, leaves)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character `position`, clamped to the text bounds."""
        char_counts, width = self.sums[0].data, self.width
        position = max(0, min(position, char_counts[1] - 1))
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= start + char_counts[node]:
                node, start = node + 1, start + char_counts[node]
        return node - width, start, start + char_counts[node]

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Overwrite leaves `first` to `last` inclusive, zero-filling unused slots, and recompute their ancestors."""
        sums = self.sums
        low = self.width + first
        high = self.width + last + 1
        sums[:, low:high] = 0
        sums[:, low : low + leaves.shape[1]] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[:, low:high] = (
                sums[:, 2 * low : 2 * high : 2] + sums[:, 2 * low + 1 : 2 * high : 2]
            )

    def updated(self, changes: list[tuple[int, int, np.ndarray]]) -> Self:
        """Return the tree with each of the sorted leaf ranges in `changes` replaced by its new leaves.

        Overflow is merged into a range's last leaf. The tree is rebuilt only if that leaf would become too large.
        """
        if all(
            leaves[0, last - first :].sum() <= 4 * LEAF_BYTES
            for first, last, leaves in changes
        ):
            for first, last, leaves in changes:
                last_slot = last - first
                self.replace(
                    first,
                    last,
                    np.column_stack(
                        [leaves[:, :last_slot], leaves[:, last_slot:].sum(axis=1)]
                    ),
                )
            return self
        old_leaves = self.sums[:, self.width :]
        parts = []
        cursor = 0
        for first, last, leaves in changes:
            parts += [old_leaves[:, cursor:first], leaves]
            cursor = last + 1
        new_leaves = np.hstack([*parts, old_leaves[:, cursor:]])
        return self.over(new_leaves[:, new_leaves[0] > 0])


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits, with their character range and the edits as (start, end, replacement)."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _find_edit_regions(
    tree: SegmentTree, text_length: int, edits: list[dict | None]
) -> list[_EditRegion]:
    """Group edits into regions, with enough context that each region still starts and ends on a pre-token boundary."""
    regions: list[_EditRegion] = []
    end = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        first_leaf, region_start, _ = tree.leaf_at(start - BOUNDARY_CONTEXT)
        last_leaf, _, region_end = tree.leaf_at(end + BOUNDARY_CONTEXT - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, region_start, region_end))
        regions[-1].last, regions[-1].end = last_leaf, region_end
        regions[-1].edits.append((start, end, edit["replacement"] or ""))
    return regions


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edits_to_block(
    texts: pa.Array,
    tree_chars: pa.Array,
    tree_tokens: pa.Array,
    edits: pa.Array,
    encoder: PieceEncoder,
) -> pa.Array:
    sums = np.vstack(
        [tree_chars.flatten().to_numpy(), tree_tokens.flatten().to_numpy()]
    )
    trees = [
        SegmentTree(sums[:, start:end])
        for start, end in pairwise(
            sizes_to_offsets(tree_chars.value_lengths().to_numpy())
        )
    ]
    regions_by_doc = []
    fragments_by_doc = []
    new_texts = []
    for text, tree, doc_edits in zip(
        texts.to_pylist(), trees, edits.to_pylist(), strict=True
    ):
        regions = _find_edit_regions(tree, len(text), doc_edits or [])
        regions_by_doc.append(regions)
        fragments_by_doc.append(
            [
                _apply_text_edits(text, region.start, region.end, region.edits)
                for region in regions
            ]
        )
        new_texts.append(
            _apply_text_edits(
                text,
                0,
                len(text),
                [edit for region in regions for edit in region.edits],
            )
        )

    leaves = _build_leaves(
        pa.array(
            [fragment for fragments in fragments_by_doc for fragment in fragments],
            pa.string(),
        ),
        encoder,
    )
    trees = [
        tree.updated([(region.first, region.last, next(leaves)) for region in regions])
        for tree, regions in zip(trees, regions_by_doc, strict=True)
    ]
    reencoded_chars = [sum(map(len, fragments)) for fragments in fragments_by_doc]
    return pa.record_batch(
        {
            "text": new_texts,
            **_build_tree_fields(trees),
            "reencoded_chars": reencoded_chars,
        }
    ).to_struct_array()


def _build_leaves(texts: pa.Array, encoder: PieceEncoder) -> Iterator[np.ndarray]:
    """Yield a two-row array for each text, holding the character and token counts of its leaves."""
    text_bytes, offsets = get_bytes_and_offsets(texts)
    pretokens = encoder.encode(texts)
    text_ids = offsets_to_segment_ids(pretokens.firsts)
    bucket_ids = (pretokens.byte_offsets[:-1] - offsets[text_ids]) // LEAF_BYTES
    is_leaf_start = (np.diff(bucket_ids, prepend=-1) != 0) | (
        np.diff(text_ids, prepend=-1) != 0
    )
    leaf_bounds = np.append(np.flatnonzero(is_leaf_start), len(text_ids))
    char_counts = sum_segments(
        text_bytes & 0xC0 != 0x80, pretokens.byte_offsets[leaf_bounds]
    )
    leaves = np.vstack(
        [char_counts, np.diff(pretokens.ids.offsets.to_numpy()[leaf_bounds])]
    )
    return (
        leaves[:, start:end]
        for start, end in pairwise(
            np.searchsorted(leaf_bounds, pretokens.firsts).tolist()
        )
    )


def _build_tree_fields(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    offsets = sizes_to_offsets([2 * tree.width for tree in trees])
    char_counts, token_counts = np.hstack([tree.sums for tree in trees])
    return {
        "n_tokens": pa.array(token_counts[offsets[:-1] + 1], pa.int64()),
        "tree_chars": build_list_array(char_counts, offsets),
        "tree_tokens": build_list_array(token_counts, offsets),
    }
