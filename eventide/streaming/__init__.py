"""Structured Streaming forms of the curation jobs over a landing folder."""
