"""Structured Streaming entry points. Each resumes from its checkpoint location without losing or duplicating work."""
