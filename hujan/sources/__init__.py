"""Readers and writers: stored tables, archive payloads, archive fetch, JDBC."""
