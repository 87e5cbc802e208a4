"""Hosted, rule-based and trained models for article classification, keyword extraction and embedding."""
