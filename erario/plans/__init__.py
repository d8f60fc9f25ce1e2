"""Job orchestration: the nightly pipeline, step status tracking, and recovery drills."""
