"""End-to-end jobs that refresh, publish, back up and migrate the stored tables."""
