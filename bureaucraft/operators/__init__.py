"""Generic DataFrame operators used by the credit jobs."""
