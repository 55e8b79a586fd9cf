"""Structured Streaming jobs. Each resumes from its checkpoint and may replay a batch."""
