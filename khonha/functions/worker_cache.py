"""Objects kept for the life of a Python worker process.

The package is shipped to executors by value, so every task gets fresh module
globals and a cache in one of them would be empty each time.  Spark reuses
worker processes between tasks; an entry of ``sys.modules`` lives as long as
the process does.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_HOME = "khonha_worker_cache"


def keep_in_worker(key: Hashable, make: Callable[[], T]) -> T:
    """The object stored under ``key`` in this process, made on first use."""
    home = sys.modules.setdefault(_HOME, types.ModuleType(_HOME))
    kept = home.__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
