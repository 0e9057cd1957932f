"""Ship this package's Python code inside the functions sent to executors.

Python-backed operators (``mapInPandas``, ``applyInPandasWithState``) send
closures to executor Python workers.  By default cloudpickle refers to
functions of an importable package by name, so every worker would need
the package installed.  Registering the package for pickling by value
embeds the code in the task instead, so the operators also run where only
PySpark is installed.
"""

from __future__ import annotations

import sys

_registered = False


def ship_package_code() -> None:
    global _registered
    if _registered:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["voltaic"])
    _registered = True
