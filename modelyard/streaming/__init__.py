"""Structured Streaming over file sources. Every job can stop and resume without losing or duplicating rows."""
