"""Readers and writers: CSV, text, JSON lines, LIBSVM and document collections."""
