"""Objects that a Python worker builds once from a broadcast value, such as an automaton."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_BUILT: list[tuple[str, Any, Any]] = []


def built_once(kind: str, value: Any, build: Callable[[Any], Any]) -> Any:
    """``build(value)``, kept while the same value is asked for; a worker holds one object at a time, as later steps need the memory."""
    if not _BUILT or _BUILT[0][0] != kind or _BUILT[0][1] is not value:
        _BUILT.clear()
        _BUILT.append((kind, value, build(value)))
    return _BUILT[0][2]
