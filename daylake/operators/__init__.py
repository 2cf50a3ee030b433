"""Operators: sinks, projections, request building and fetching, step reports."""
