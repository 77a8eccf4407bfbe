"""Model storage, distribution to executors, and inference as DataFrame columns."""
