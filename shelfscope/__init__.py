"""Marketplace price analytics on Spark.

Catalog snapshots scraped as CSV are landed, appended to a raw text table,
cleaned into typed staging rows, and turned into a price-history fact table,
product and category dimensions, data-quality reports and market analytics.
Every step is a DataFrame -> DataFrame function that composes with
``DataFrame.transform`` and runs as an ordinary Spark job.
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions of this package that run in Python workers (CSV and ZIP
    readers) are pickled with their code, so executors need no installed copy."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
