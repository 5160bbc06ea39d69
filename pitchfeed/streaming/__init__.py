"""Structured Streaming jobs. Each accepts message streams, so any topic or stored table can be its source."""
