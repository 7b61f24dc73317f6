"""Objects that outlive a task in a Python worker."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

_STORE = "pitchscope_worker_store"


def kept(name: str, make: Callable):
    """The object of this name in this worker, made on first use.

    This package reaches the workers by value, anew for each task, so its own module
    variables start afresh; what a later task shall find lies in a module of its own.
    """
    store = vars(sys.modules.setdefault(_STORE, ModuleType(_STORE)))
    if name not in store:
        store[name] = make()
    return store[name]
