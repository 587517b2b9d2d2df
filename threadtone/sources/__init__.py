"""Readers and writers: stored tables, raw dumps, label files, reports and saved models."""
