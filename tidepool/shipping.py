"""Code that runs inside Python tasks is shipped with the task itself.

The package is registered for serialisation by value, so executors need not have it installed
(functions handed to ``mapInPandas`` or ``foreachPartition`` carry their code); a package
installed on every executor works the same way.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Serialise functions of ``module`` (and its submodules) by value when shipped to tasks."""
    cloudpickle.register_pickle_by_value(module)
