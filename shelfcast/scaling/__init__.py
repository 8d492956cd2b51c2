"""Utilities for scaling operators to large tables and skewed keys."""
