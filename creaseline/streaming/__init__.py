"""Structured Streaming jobs that update warehouse tables as files and events arrive."""
