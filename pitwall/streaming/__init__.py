"""Structured Streaming jobs. None uses a watermark, because late-arriving laps must never be dropped."""
