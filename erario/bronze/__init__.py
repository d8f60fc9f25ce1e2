"""Bronze layer: validate incoming files, ingest their lines as raw text and quarantine malformed lines."""
