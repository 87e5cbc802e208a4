"""Test data, comparison helpers and pure-Python reference implementations of the jobs."""
