"""Skew-resistant query patterns that keep partitions balanced when one key holds a large share of the rows."""
