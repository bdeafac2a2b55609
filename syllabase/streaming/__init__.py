"""Streaming jobs that incrementally merge landed rows into warehouse tables.

Each call processes the data that has landed since the previous call, then stops; its checkpoint is
stored in the warehouse folder. No watermark is used, so late rows are never dropped: the final
tables are the same regardless of arrival order and micro-batch boundaries.
"""
