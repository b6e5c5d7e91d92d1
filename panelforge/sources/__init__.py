"""Readers and writers: statement exports, CSV files, family stores, prediction files."""
