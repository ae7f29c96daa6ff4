"""Readers: stored tables, feed records, staged CSV lines, raw landing lines, the paged API."""
