"""spendlens: procurement-spend auditing on Apache Spark.

Every operator is a plain function from DataFrames (plus a :class:`Policy`
or parameters) to a DataFrame, so operators compose into one lazy Catalyst
plan.  ``spendlens.plans`` wires operators to a folder of Parquet tables;
``spendlens.streaming`` runs the streaming variants.
"""

from spendlens.policy import Policy

__all__ = ["Policy"]
__version__ = "0.1.0"
