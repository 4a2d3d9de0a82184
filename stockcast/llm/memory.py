"""A bounded memory for values that a task needs again and again, such as word codes."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """Values of ``make`` by key. Beyond ``limit`` keys a new generation begins; the one
    before stays at hand, so keys in steady use are never lost."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
