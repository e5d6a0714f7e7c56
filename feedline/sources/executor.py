"""Making Python code that runs inside Spark tasks available on the executors.

Functions handed to ``mapInPandas``, ``foreachPartition`` or a streaming
``foreachBatch`` are pickled on the driver. By default a function from an
importable module is pickled by reference, which fails on executors where
this package is not installed. Modules holding such functions register
themselves here so their functions travel by value instead; they keep their
executor-side code self-contained (standard library, pandas, pyarrow).
"""

from __future__ import annotations

import pickle
import sys
import types
import uuid
from collections.abc import Callable, Hashable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    """Pickle functions defined in ``module_name`` by value when tasks are built."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def once_per_process(name: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make()`` returned for ``key``, kept for later tasks of the same Python process.

    Functions that travel by value get new module globals in every task, and globals filled on
    the driver would travel with them. So what is kept hangs on a module that only this
    process has. One object is kept for each ``name``; another ``key`` replaces it.
    """
    kept = vars(sys.modules.setdefault("_kept_in_process", types.ModuleType("_kept_in_process")))
    if name not in kept or kept[name][0] != key:
        kept.pop(name, None)
        kept[name] = (key, make())
    return kept[name][1]


class SharedValue:
    """An object of this package's own classes, broadcast together with their code.

    A plain broadcast names an object's class by its module, which executors may not have.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._kind, self._key = type(value).__qualname__, uuid.uuid4().hex
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        return once_per_process(self._kind, self._key, lambda: pickle.loads(self._sent.value))


ship_by_value(__name__)
