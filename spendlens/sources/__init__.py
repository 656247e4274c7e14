"""Readers and writers for the spend tables and their file exports."""
