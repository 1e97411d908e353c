"""Incremental bucket aggregates over readings arriving as a stream."""
