"""Native column expressions used across the jobs."""
