"""A function's results, kept for arguments that come again and again."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Maps an argument to the function's result and keeps it; forgets all when ``most`` are kept."""

    def __init__(self, function: Callable, most: float = float("inf")):
        super().__init__()
        self.function = function
        self.most = most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
