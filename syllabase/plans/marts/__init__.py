"""Data marts for the dashboard and their export to downstream tools."""
