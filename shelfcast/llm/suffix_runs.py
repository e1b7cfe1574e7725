"""Front-coded sorted string runs, and a k-way merge that uses their longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any

import zstandard

# (LCP length in bytes with the previous string, string, payload)
Entry = tuple[int, bytes, Any]

# Sentinel for an exhausted run. Its LCP is lower than any real entry's, so it loses every comparison.
_EXHAUSTED_ENTRY = (-1, b"", None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to match."""
    stop = min(len(first), len(second))
    diff_bits = int.from_bytes(first[known:stop]) ^ int.from_bytes(second[known:stop])
    return stop - (diff_bits.bit_length() + 7) // 8


def encode_run(entries: Sequence[tuple[bytes, Any]]) -> bytes:
    """Serialize and compress sorted strings with their payloads, omitting each string's LCP with the previous one."""
    encoded, previous = [], b""
    for string, payload in entries:
        lcp = common_prefix(previous, string)
        encoded.append((lcp, string[lcp:], payload))
        previous = string
    return zstandard.compress(pickle.dumps(encoded), 1)


def read_run(run: bytes) -> Iterator[Entry]:
    """Decode the entries of a run produced by :func:`encode_run` earlier in the same job."""
    string = b""
    for lcp, suffix, payload in pickle.loads(zstandard.decompress(run)):
        string = string[:lcp] + suffix
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, updating LCP lengths for the merged order.

    Each node stores the losing run and its LCP with the winner. The next string from the winning run is compared only
    with strings that lost to the same winner, and its own LCP with that winner is already known. The longer LCP wins
    without a string comparison. Bytes are compared only on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED_ENTRY) for run in runs]
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def sift_up(run: int) -> tuple[int, int]:
        """Propagate a run's head toward the root. During initialization, stop at the first empty node."""
        lcp, node = heads[run][0], (run + n_runs) // 2
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                key = heads[run][1]
                other_key = heads[other_run][1]
                loser_lcps[node] = pair_lcp = common_prefix(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, other_run
            node //= 2
        return run, lcp

    winner, lcp = 0, -1
    for run in range(n_runs):
        winner, lcp = sift_up(run)
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = next(runs[winner], _EXHAUSTED_ENTRY)
        winner, lcp = sift_up(winner)
