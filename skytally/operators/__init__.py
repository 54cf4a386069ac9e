"""Reusable DataFrame operators: dedupe, staging, spatial joins, calendar
windows and data checks."""
