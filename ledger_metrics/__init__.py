"""Block timing and operator liveness analytics for a consensus chain and its domains, on Spark."""

import sys

from pyspark import cloudpickle

from ledger_metrics.settings import Settings
from ledger_metrics.sources.store import Store

__all__ = ["Settings", "Store"]

# Pickle the few numpy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
