"""centrifuge: centroid clustering (Lloyd's algorithm) on Spark DataFrames.

Points are rows with an orderable id and an ``array<double>`` feature vector.
Seeds are the first k points in id order, every pass assigns each point to
its nearest centroid (lowest id on ties) and moves each centroid to the mean
of its points, and the loop stops on an absolute or a variance-relative
movement threshold.  Parsing of landed text, centroid snapshot files,
reports and streaming scoring are built around that loop.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no copy of it."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
