"""Structured Streaming jobs over the live trip feed, file deliveries and forecasts."""
