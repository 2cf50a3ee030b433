"""Structured Streaming versions of the loads and reports.

Sources are folders that files land in; each job keeps its progress in a
checkpoint folder, so stopping and restarting resumes where it left off
without losing or repeating input.
"""
