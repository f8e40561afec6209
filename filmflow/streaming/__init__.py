"""Structured Streaming jobs over spool folders and topics."""
