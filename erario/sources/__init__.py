"""Data sources and storage: input tables, source files and warehouse tables."""
