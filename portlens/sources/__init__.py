"""Readers and writers of the delivered tables, sheets, monthly files and the lake."""
