"""Distribute the library's executor-side Python helpers to the executors."""

from types import ModuleType

from pyspark import cloudpickle


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed.

    Any other modules from this library that its executor-side code uses must also be registered.
    """
    cloudpickle.register_pickle_by_value(module)
