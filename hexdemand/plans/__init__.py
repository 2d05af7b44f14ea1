"""End-to-end batch jobs that compose operators and persist their results to output directories."""
