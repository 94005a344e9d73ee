"""Composable DataFrame operators: aggregates, encoders, windows, joins, metrics and blends."""
