"""Spend policy: thresholds, the restricted-vendor list and department budgets.

The policy is a parameter of every rule operator.  Values not given keep the
built-in defaults.  Lists come either from code or from the policy tables
(``restricted_vendors``, ``department_budgets``).  Up to ``max_entries`` restricted
vendors become part of the plan; a longer list stays a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from spendlens.functions.tables import collect_bounded


@dataclass(frozen=True)
class Policy:
    max_receiptless_amount: float = 50.0
    mandatory_po_threshold: float = 5000.0
    high_risk_uncategorized_threshold: float = 10000.0
    off_hours_start_hour: int = 1
    off_hours_end_hour: int = 4
    off_hours_max_amount: float = 1000.0
    restricted_vendors: tuple[str, ...] = ()
    restricted_table: DataFrame | None = None
    department_monthly_budget_limits: tuple[tuple[str, float], ...] = field(default=())
    duplicate_window_hours: float = 48.0
    zscore_threshold: float = 3.0

    def with_tables(
        self,
        restricted: DataFrame | None = None,
        budgets: DataFrame | None = None,
        max_entries: int = 1000,
    ) -> "Policy":
        """Return a copy whose lists are read from the policy tables."""
        out = self
        if restricted is not None:
            rows = restricted.select("vendor_pattern").limit(max_entries + 1).collect()
            if len(rows) > max_entries:
                out = replace(out, restricted_vendors=(), restricted_table=restricted)
            else:
                out = replace(out, restricted_vendors=tuple(r[0] for r in rows if r[0] is not None), restricted_table=None)
        if budgets is not None:
            rows = collect_bounded(budgets.select("department", "monthly_limit"), 1_000_000, "budget table")
            out = replace(out, department_monthly_budget_limits=tuple((r[0], float(r[1])) for r in rows))
        return out
