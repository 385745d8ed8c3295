"""Structured Streaming jobs that keep the shop's figures and snapshots current."""
