"""Readers and writers for cohorts, uploaded files and stored tables."""
