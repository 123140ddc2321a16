"""End-to-end jobs and per-report queries over a folder of tables."""
