"""Running a table-driven automaton over many texts at once.

Texts are cut into stretches of equal length that lie side by side, and every step moves all of
them on by one symbol with one look-up. A stretch begins with the symbols before it, so that an
automaton which only remembers that many is in the right state when the stretch proper begins.
"""

from __future__ import annotations

import numpy as np

STRETCH = 256


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def stretches(codes: list[np.ndarray], before: int, first: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols in columns of ``before + STRETCH``, and the text of each column. ``first``
    stands before a text begins, ``pad`` after it ends."""
    counts = np.array([max(1, -(-len(c) // STRETCH)) for c in codes])
    owner = np.repeat(np.arange(len(codes)), counts)
    lead, parts = np.full(before, first, np.uint8), []
    for code, count in zip(codes, counts.tolist()):
        parts += [lead, code, np.full(count * STRETCH - len(code), pad, np.uint8)]
    flat = np.concatenate(parts)
    begins = np.arange(len(owner)) * STRETCH + owner * before
    return flat[begins + np.arange(before + STRETCH)[:, None]], owner
