"""Serialization support for running NumPy code on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are sent with the tasks that call them.

    Executors then need NumPy, pandas and PyArrow, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
