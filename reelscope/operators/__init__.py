"""Reusable DataFrame operators: conforming, joins, revenue merges, ordered
per-key logic, sketches, graph and similarity jobs, and table maintenance."""
