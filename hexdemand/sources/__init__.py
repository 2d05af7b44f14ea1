"""Readers, writers and job-managed tables."""
