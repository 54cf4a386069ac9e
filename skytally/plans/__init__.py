"""Marts, metrics, reports, collectors and the full build."""
