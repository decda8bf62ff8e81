"""Restartable Structured Streaming jobs. ``job`` has the shared code; ``app`` runs multiple jobs."""
