"""The array work inside the tasks of ``repeated_passages``.

A window is a string of ``width`` bytes. Its anchor is the position with the smallest hash in its
first third, so equal windows have their anchors at the same place. A segment is a run of windows
that share an anchor.
"""

from collections.abc import Callable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

WINDOWS_PER_BATCH = 2**16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


def reach(width: int) -> int:
    """The number of leading positions of a window among which its anchor is chosen."""
    return width // 3


def anchor_overlap_bytes(width: int) -> int:
    """How many bytes from an anchor on belong to every one of its windows."""
    return width - reach(width) + 1


def segments(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Blocks of rows ``(anchor, start, end, fingerprint of the anchor's sure bytes)``."""
    choices = reach(width)
    sure = anchor_overlap_bytes(width)
    for base in range(0, len(text) - width + 1, WINDOWS_PER_BATCH):
        windows = min(WINDOWS_PER_BATCH, len(text) - width + 1 - base)
        grams = np.ndarray(windows + choices - 1, "<u8", text, base, strides=1)
        lowest = grams * HASH_MULTIPLIER & ~POSITION_MASK | np.arange(
            len(grams), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, choices - covered):
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered = covered + step
        cuts = np.concatenate(
            ([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [windows])
        )
        anchors = (lowest[cuts[:-1]] & POSITION_MASK).astype(np.int64) + base
        marks = [
            xxh3_64_intdigest(text[at : at + sure]) >> 1 for at in anchors.tolist()
        ]
        yield np.column_stack(
            (anchors, cuts[:-1] + base, cuts[1:] + base + width - 1, marks)
        )


def phrase_bounds(anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A phrase runs from an anchor to the next one, or to the end of its sure bytes."""
    starts = np.unique(anchors)
    limits = starts + anchor_overlap_bytes(width)
    return starts, np.minimum(limits, np.append(starts[1:], limits[-1]))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """The maximal runs that rows ``(start, end)`` cover, in order."""
    starts = np.sort(spans[:, 0])
    ends = np.sort(spans[:, 1])
    opens = np.ones(len(spans), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return np.column_stack((starts[opens], ends[np.roll(opens, -1)]))


def are_covered(spans: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether each span lies inside one of the merged runs."""
    runs_begun = np.searchsorted(runs[:, 0], spans[:, 0], "right")
    return np.append(0, runs[:, 1])[runs_begun] >= spans[:, 1]


def find_shared_windows(
    contents: list[bytes], leads: np.ndarray, width: int
) -> np.ndarray:
    """For each segment, the ``(start, end)`` of its windows that another one has too.

    ``leads`` are the offsets of the anchors. A segment without such a window gets ``end`` 0.
    """
    before = _make_prefix_ranker(
        [text[:n][::-1] for text, n in zip(contents, leads)], reach(width)
    )
    after = _make_prefix_ranker([text[n:] for text, n in zip(contents, leads)], width)
    sizes = np.array([len(text) for text in contents])
    found = np.zeros((len(contents), 2), np.int64)
    for shift in range(reach(width)):
        starts = leads - shift
        having = np.flatnonzero((starts >= 0) & (starts + width <= sizes))
        classes = (before(shift) * len(contents) + after(width - shift))[having]
        _, members, counts = np.unique(classes, return_inverse=True, return_counts=True)
        shared = having[counts[members] > 1]
        found[shared, 0] = starts[shared]
        found[shared, 1] = np.maximum(found[shared, 1], starts[shared] + width)
    return found


def _make_prefix_ranker(
    strings: list[bytes], longest: int
) -> Callable[[int], np.ndarray]:
    """A function that numbers the strings by their first so many bytes."""
    padded = np.array(strings, f"S{longest}")
    order = np.argsort(padded)
    cells = padded[order].view(np.uint8).reshape(-1, longest)
    differs = cells[1:] != cells[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), longest)
    places = np.argsort(order)
    return lambda depth: np.append(0, np.cumsum(common < depth))[places]
