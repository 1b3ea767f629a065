"""Structured Streaming jobs over the transaction feed and the CSV score feeds."""
