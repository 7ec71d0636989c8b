"""Readers and writers for the file formats and table layouts that the jobs use."""
