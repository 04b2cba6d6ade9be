"""Dictionary encoding of the words in a block of texts, so that each distinct word is processed once per block."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerlake.llm.arrays import sizes_to_offsets, concat_ranges

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` consists of the words `distinct[ids[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null texts into words matching `WORD_PATTERN`."""
        token_lists = pc.ascii_split_whitespace(texts)
        return cls.of_lists(token_lists, lambda distinct: pc.not_equal(distinct, ""))

    @classmethod
    def of_lists(
        cls, token_lists: pa.ListArray, predicate: Callable[[pa.Array], pa.BooleanArray]
    ) -> Self:
        """Dictionary-encode lists of strings, keeping only the strings that satisfy `predicate`."""
        encoded = pc.dictionary_encode(token_lists.flatten())
        keep_mask = predicate(encoded.dictionary).to_numpy(zero_copy_only=False)
        ids = np.where(keep_mask, np.cumsum(keep_mask) - 1, -1)[
            encoded.indices.to_numpy()
        ]
        offsets = sizes_to_offsets(ids >= 0)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary.filter(keep_mask), ids[ids >= 0], offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> Self:
        """Apply `transform` to each word and re-tokenize the result into zero or more words."""
        replacements = self.of(transform(self.distinct))
        sizes = replacements.sizes[self.ids]
        ids = replacements.ids[concat_ranges(replacements.offsets[self.ids], sizes)]
        return type(self)(
            replacements.distinct, ids, sizes_to_offsets(sizes)[self.offsets]
        )
