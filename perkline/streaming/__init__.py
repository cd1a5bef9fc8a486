"""Structured Streaming forms of the transaction split, running reports and feed handling."""
