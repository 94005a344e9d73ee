"""Scans of the input tables and logs, and the writers of job outputs."""
