"""Tokenize text in cached pieces, so the tokenizer encodes each distinct piece only once.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. A piece is a sequence of pre-tokens
between two positions that are always boundaries, regardless of the surrounding text:

- before a space that is followed by a non-whitespace character;
- after an ASCII letter that is followed by a non-letter ASCII character.

Encoding the pieces therefore gives the same tokens as encoding the full text. Other tokenizers use one piece per text.
"""

import json
import os
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerlake.llm.arrays import (
    get_bytes_and_offsets,
    build_list_array,
    sizes_to_offsets,
    find_indices,
)

# Maximum number of characters needed on either side of a position to decide whether it is a boundary.
BOUNDARY_CONTEXT = 2
MAX_CACHE_BYTES = 48 << 20

_PIECES_PER_TEXT = 32
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast the contents of a `tokenizers` file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8")
    )


@dataclass(frozen=True)
class Pieces:
    """Encoded pieces for a batch of texts. Text `i` consists of pieces `firsts[i]` to `firsts[i + 1]` (exclusive)."""

    firsts: np.ndarray
    byte_offsets: np.ndarray
    ids: pa.ListArray


class PieceEncoder:
    """Tokenizer wrapper with a size-limited cache of encoded pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_between = self._cuts_before = np.zeros(1 << 16, bool)
        if _is_plain_byte_level(config := json.loads(tokenizer_json)):
            self._cuts_between, self._cuts_before = _build_boundary_tables(
                config["added_tokens"]
            )
            self._token_bytes = _token_bytes(config)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Pieces:
        # Growing the cache leaves behind freed buffers that are too small to be reused.
        pa.default_memory_pool().release_unused()
        data, offsets = get_bytes_and_offsets(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = self._cuts_before[byte_pairs]
        # Ignore byte pairs that span two texts.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[1 : len(byte_pairs) + 1] |= self._cuts_between[byte_pairs]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        encoded = pieces.dictionary_encode()
        return Pieces(
            np.searchsorted(bounds, offsets),
            bounds,
            self._ids_of(encoded.dictionary).take(encoded.indices),
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES
        ):
            # Frequent pieces tend to be cached first, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = find_indices(self._known, unique_pieces)
        cache_misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(cache_misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Encode uncached pieces, concatenating those that start with a boundary to reduce per-text overhead."""
        data, offsets = get_bytes_and_offsets(pieces)
        first_pairs = (
            data[offsets[:-1]].astype(np.uint16) << 8
            | data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        )
        is_chunk_start = ~self._cuts_before[first_pairs] | (
            np.arange(len(pieces)) % _PIECES_PER_TEXT == 0
        )
        content = data.tobytes()
        bounds = offsets[np.append(is_chunk_start, True)].tolist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [
            encode([content[start:end].decode()])[0].ids
            for start, end in pairwise(bounds)
        ]
        ids = pa.array(encoded, self._known_ids.type)
        if len(ids) == len(pieces):
            return ids
        return build_list_array(
            ids.values,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids.values.to_numpy()]), offsets
            ),
        )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token by id. Assumes a byte-level vocabulary (one character per byte)."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    )


def _build_boundary_tables(added_tokens: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Build two byte-pair lookup tables, marking boundaries between the two bytes and before the first byte."""
    split_between, split_before = np.zeros((2, 256, 256), bool)
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    split_between[is_letter, :128] = ~is_letter[:128]
    split_before[0x20] = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
    # Added tokens must not be split, and whitespace before one is tokenized as trailing whitespace.
    for content in (token["content"].encode() for token in added_tokens):
        split_before[0x20, content[0]] = False
        for pair in pairwise(content):
            split_between[pair] = False
    return split_between.ravel(), split_before.ravel()
