"""Structured Streaming operators, stream runners and sinks."""
