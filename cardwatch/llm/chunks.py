"""Work on the distinct space-separated chunks of texts, each done once.

Texts repeat their chunks (words with their punctuation) many times. A
``ChunkCache`` computes a value for the chunks it has not met yet, all
together, and looks the others up. It is bounded: chunks that have not been
met for a while are forgotten, which costs time but never changes a result.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Sequence

MAX_CHUNKS = 400_000

_kept: dict[tuple, object] = {}


def kept_model(build: Callable, *args) -> object:
    """``build(*args)``, which the worker keeps from task to task until it needs another or forgets it."""
    key = (build, *args)
    if key not in _kept:
        forget_models()
        _kept[key] = build(*args)
    return _kept[key]


def forget_models() -> None:
    """Free what earlier tasks of this worker kept; workers outlive the jobs they served."""
    if _kept:
        _kept.clear()
        gc.collect()


class ChunkCache:
    """Values of chunks, computed in bulk by ``compute(new_chunks) -> values``.

    About ``limit`` chunks are held. When half of them are new, these are set
    aside in place of those set aside before. Chunks that come up again return
    from there, so common ones are never forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence], limit: int = MAX_CHUNKS, keep: bool = True):
        self.compute = compute
        self.limit = limit // 2 if keep else limit
        self.keep = keep  # False: start anew when full
        self.values: dict[str, object] = {}
        self.aside: dict[str, object] = {}

    def learn(self, texts: Sequence[Sequence[str]]) -> None:
        """Make sure that ``values`` has every chunk of ``texts``."""
        new = set().union(*texts) if texts else set()
        if len(self.values) > self.limit:
            self.aside, self.values = self.values if self.keep else {}, {}
        # asks for each new chunk; set operations would walk through all that is held
        values, aside = self.values, self.aside
        chunks = []
        for c in new:
            if c not in values:
                if c in aside:
                    values[c] = aside[c]
                else:
                    chunks.append(c)
        if chunks:
            values.update(zip(chunks, self.compute(chunks)))

    def look_up(self, texts: Sequence[Sequence[str]]) -> list[list]:
        """The values of the chunks of each text. No value may be None."""
        found = [list(map(self.values.get, t)) for t in texts]
        odd = [i for i, values in enumerate(found) if None in values]
        if odd:
            new = [[c for c, v in zip(texts[i], found[i]) if v is None] for i in odd]
            self.learn(new)
            # those found before may have been set aside since; their values are at hand
            for i in odd:
                found[i] = [self.values[c] if v is None else v for c, v in zip(texts[i], found[i])]
        return found


def in_parts(texts: list[str], characters: int = 4_000_000) -> list[list[str]]:
    """``texts`` cut into runs of about so many characters, to bound what is held at once."""
    parts, held = [[]], 0
    for t in texts:
        if held > characters:
            parts.append([])
            held = 0
        parts[-1].append(t)
        held += len(t)
    return parts
