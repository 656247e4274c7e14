"""Python-worker support for the few operators that run Python in tasks."""

from __future__ import annotations


def ship_package_by_value() -> None:
    """Serialize this package's functions by value for Python workers, so
    executors need no installed copy of the package."""
    from pyspark import cloudpickle

    import spendlens

    cloudpickle.register_pickle_by_value(spendlens)
