"""Ship Python helpers to tasks without installing this package on workers.

Functions passed to ``mapInPandas`` and friends are pickled by reference when
their module is importable on the driver, which would require the package on
every executor. Registering the helper's module for pickling by value sends
its code with the task instead.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions of ``module`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(module)
