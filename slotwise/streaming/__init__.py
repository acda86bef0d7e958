"""Structured Streaming jobs over the booking command and slot proposal feeds."""
