"""NumPy geometry helpers for processing batches inside Spark tasks."""
