"""Readers and writers of log tables, side tables, directory listings and streams."""
