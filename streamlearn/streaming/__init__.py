"""Long-running, restartable Structured Streaming jobs."""
