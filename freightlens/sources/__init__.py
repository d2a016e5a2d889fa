"""Readers and writers: source extracts in, star-schema tables out."""
