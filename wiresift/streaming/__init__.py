"""Structured Streaming jobs. Each keeps late data and matches its batch counterpart's result, even after restarts."""
