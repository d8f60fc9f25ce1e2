"""Streaming table updates. Late data is never dropped, and restarts neither lose nor duplicate rows."""
