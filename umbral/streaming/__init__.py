"""Structured Streaming jobs over arriving delivered payout-file lines."""
