"""A bounded memory for results that recur, such as the encodings of words."""

from __future__ import annotations

from collections.abc import Callable


class Recent[T]:
    """Remembers results by key: about ``limit`` that were asked for once lately, and as many that came back."""

    def __init__(self, compute: Callable[[list[str]], dict[str, T]], limit: int = 200_000):
        self.compute, self.limit = compute, limit
        self.once: dict[str, T] = {}
        self.again: dict[str, T] = {}

    def look_up(self, keys: set[str]) -> dict[str, T]:
        """The result of every key; those not remembered are computed together."""
        found = {k: self.again[k] for k in keys & self.again.keys()}
        second = {k: self.once.pop(k) for k in keys & self.once.keys()}
        new = self.compute(list(keys - found.keys() - second.keys()))
        for name, results in (("again", second), ("once", new)):
            kept = getattr(self, name)
            if len(kept) < self.limit:
                kept.update(results)
            else:
                setattr(self, name, dict(results))
        return found | second | new
