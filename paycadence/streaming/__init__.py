"""Structured Streaming jobs over the payment posting feed."""
