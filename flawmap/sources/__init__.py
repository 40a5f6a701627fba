"""Readers for feed documents, the landing zone and the archive tables."""
