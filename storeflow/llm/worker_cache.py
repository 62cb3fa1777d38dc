"""The large helper, such as a vocabulary's codec, that a Python worker keeps between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Helper = TypeVar("Helper")
_kept: dict[Hashable, object] = {}


def helper(key: Hashable, make: Callable[[], Helper]) -> Helper:
    """What ``make`` gives, made once for ``key``. Workers outlive a stage, so
    a new helper takes the place of the last one."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free the memory of an earlier stage's helper."""
    _kept.clear()
