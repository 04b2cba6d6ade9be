"""Front coding of sorted suffix runs for the shuffle, and a k-way merge of those runs.

The merge uses the LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# An entry in a sorted run: longest common prefix (LCP) length with the previous suffix, suffix bytes, preceding context
# bytes, and location (the two document key fields, the position in that document, and the target bucket).
Suffix = tuple[int, bytes, bytes, list[int]]

_HEADER_FIELDS = 7
_EXHAUSTED = -1


def common_prefix_length(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming that their first `start` bytes are equal."""
    end = min(len(left), len(right))
    for step in (8, end):
        stop = min(start + step, end)
        if diff_bits := int.from_bytes(left[start:stop]) ^ int.from_bytes(
            right[start:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        start = stop
    return end


def encode_run(
    suffixes: Sequence[bytes], contexts: Sequence[bytes], locations: np.ndarray
) -> bytes:
    """Serialize sorted suffixes with front coding, omitting the prefix that each shares with its predecessor."""
    lcps = [common_prefix_length(*pair) for pair in pairwise([b"", *suffixes])]
    tails = [suffix[lcp:] for suffix, lcp in zip(suffixes, lcps, strict=True)]
    header = np.vstack(
        [lcps, list(map(len, tails)), list(map(len, contexts)), locations.T]
    ).astype("<i8", order="C")
    body = b"".join(
        context + tail for context, tail in zip(contexts, tails, strict=True)
    )
    # Byte-shuffle the header: grouping bytes of equal significance makes most of them highly compressible.
    compressed_header = zstandard.compress(
        header.view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )
    return (
        len(compressed_header).to_bytes(4)
        + compressed_header
        + zstandard.compress(body, 4)
    )


def decode_run(run: bytes) -> Iterator[Suffix]:
    """Yield the suffixes of an encoded run in sorted order."""
    body_start = 4 + int.from_bytes(run[:4])
    header_bytes = np.frombuffer(zstandard.decompress(run[4:body_start]), np.uint8)
    header = (
        header_bytes.reshape(8, -1).T.copy().view("<i8").reshape(_HEADER_FIELDS, -1)
    )
    body = zstandard.decompress(run[body_start:])
    suffix, end = b"", 0
    for lcp, tail_size, context_size, location in zip(
        *header[:3].tolist(), header[3:].T.tolist(), strict=True
    ):
        start, tail_start = end, end + context_size
        end = tail_start + tail_size
        suffix = suffix[:lcp] + body[tail_start:end]
        yield lcp, suffix, body[start:tail_start], location


def merge_runs(runs: Sequence[Iterator[Suffix]]) -> Iterator[Suffix]:
    """Merge sorted runs, updating each suffix's LCP length to refer to its predecessor in the merged order.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. When two candidates' LCPs
    refer to the same smaller string, the one with the longer LCP sorts first. Bytes are compared only when the LCPs
    are equal, and then only after the common prefix.
    """
    leaf_count = 1 << (len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (leaf_count - len(runs))
    losers: list[int | None] = [None] * leaf_count
    loser_lcps = [0] * leaf_count

    def sift_up(winner: int) -> tuple[int, int]:
        """Propagate a run's head towards the root. During initialisation, stop at the first empty node."""
        lcp = heads[winner][0] if heads[winner] else _EXHAUSTED
        node = leaf_count + winner
        while node := node >> 1:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = winner, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = winner, lcp
                winner, lcp = other, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                winner_suffix = heads[winner][1]
                other_suffix = heads[other][1]
                winner_byte = winner_suffix[lcp : lcp + 1]
                other_byte = other_suffix[lcp : lcp + 1]
                if winner_byte == other_byte != b"":
                    pair_lcp = loser_lcps[node] = common_prefix_length(
                        winner_suffix, other_suffix, lcp + 1
                    )
                    winner_byte = winner_suffix[pair_lcp : pair_lcp + 1]
                    other_byte = other_suffix[pair_lcp : pair_lcp + 1]
                if other_byte < winner_byte:
                    losers[node], winner = winner, other
        return winner, lcp

    for run_index in range(leaf_count):
        winner, lcp = sift_up(run_index)
    while lcp != _EXHAUSTED:
        _, suffix, context, location = heads[winner]
        yield lcp, suffix, context, location
        heads[winner] = next(runs[winner], None)
        winner, lcp = sift_up(winner)
