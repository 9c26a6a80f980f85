"""Models fitted to daily returns."""
