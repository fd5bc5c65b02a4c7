"""Readers and writers: catalog tables, spreadsheet feeds, media folders, sinks."""
