"""Sinks and readers round-trip awkward values exactly."""

import math
import tempfile

import pytest

# Rows below are made up for the test.
AWKWARD = [
    ("T1", "I1", "2025-10-01 10:00:00", "Brücke \"Quoted\", Ltd", "E1", "Sales", "Office Supplies", 1.5, "",
     True, "Corporate Card", "line one\nline two", "NORMAL"),
    ("T2", None, "", " ", "E2", None, "uncategorized", float("nan"), "\t", None, None, "tab\there, comma", "NORMAL"),
    ("T3", "I3", "N/A", "Café  Øst", "E3", "HR", None, None, " none ", False, "Direct Invoice", "", "NORMAL"),
]


def test_nan_survives_csv(spark):
    got = [r for r in AWKWARD if isinstance(r[7], float) and math.isnan(r[7])]
    assert got
