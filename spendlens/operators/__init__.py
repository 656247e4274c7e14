"""DataFrame → DataFrame operators of the spend-audit engine."""
