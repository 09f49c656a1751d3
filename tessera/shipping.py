"""Make worker-side Python code travel with the job.

Functions run on executors (pandas UDFs, grouped-map and stateful
functions) are pickled by value when their module is registered here, so
executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
