"""Structured Streaming variants of the audit, policy-flag, duplicate and
budget jobs.  Every query checkpoints its progress, so a restart resumes
without losing or repeating results."""
