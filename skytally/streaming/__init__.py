"""Restart-safe Structured Streaming upserts into the history stores."""
