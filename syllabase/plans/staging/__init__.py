"""Staging layer: load landed responses and files into typed tables with change history."""
