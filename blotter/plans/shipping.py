"""Serialization of the small amount of Python code that runs on executors."""

from types import ModuleType

from pyspark import cloudpickle


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)
