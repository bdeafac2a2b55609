"""Curriculum analyses not covered by the dashboard: history, structure and readiness."""
