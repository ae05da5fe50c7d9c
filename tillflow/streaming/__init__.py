"""Restartable Structured Streaming jobs that load data from topics into the bronze, silver and gold layers."""
