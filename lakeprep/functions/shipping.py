"""Let Python workers run this package's UDFs without the package installed on them.

Functions are normally pickled as a module name plus a function name, so every worker must be
able to import this package.  Modules registered here are pickled by value instead; the
functions they hold only use the standard library, pandas, NumPy and Arrow, which every
PySpark worker has.  Installing the package on the cluster works as well.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_functions(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
