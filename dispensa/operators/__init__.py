"""Reusable DataFrame operators: versions, change capture, keyed writes, windows."""
