"""Readers and writers of stored tables, each with an explicit schema."""
