"""Readers for edge dumps and typed tables, and sinks for results."""
