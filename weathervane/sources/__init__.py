"""Readers and writers: landing tables, observation and feature-file readers, text and CSV sinks."""
