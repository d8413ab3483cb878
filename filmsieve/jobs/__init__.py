"""End-to-end batch jobs. Each is safe to rerun after a failure."""
