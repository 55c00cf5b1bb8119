"""Loaders for archive files, the message feed and the station list; tables and sinks."""
