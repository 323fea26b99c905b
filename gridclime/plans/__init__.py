"""Batch jobs and reports, composed from the sources, operators and storage."""
