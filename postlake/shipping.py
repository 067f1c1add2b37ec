"""Ship this package's Python functions to workers with the task.

Functions handed to Spark (model factories, ``mapInPandas`` bodies) are
pickled by reference to their module; workers without this package installed
could not import them.  Registering the module for by-value pickling sends the
code along instead, the same effect as ``--py-files`` without a deployment step.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle

PACKAGE = __name__.split(".")[0]


def ship_module(module: ModuleType | str) -> None:
    mod = sys.modules[module] if isinstance(module, str) else module
    if mod.__name__.split(".")[0] == PACKAGE:
        cloudpickle.register_pickle_by_value(mod)
