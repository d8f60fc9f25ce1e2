"""Shared test helpers for comparing results and building small tables."""
