"""Reusable DataFrame operators: ranking, pattern tagging, graphs, runs."""
