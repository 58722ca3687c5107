"""Reusable DataFrame operators: statistics, sampling and model steps."""
