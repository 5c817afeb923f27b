"""Readers and writers: log folders, the lake, stored tables and exports."""
