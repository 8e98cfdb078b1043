"""A bounded memo of a function's results, kept by each worker process."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """``memo[key]`` is ``compute(key)``; at ``size`` keys the memo starts anew."""

    def __init__(self, compute: Callable, size: int = 500_000):
        super().__init__()
        self.compute = compute
        self.size = size

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value
