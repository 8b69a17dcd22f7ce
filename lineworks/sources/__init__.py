"""Readers for the landed-lines tables and the file listing, raw text folders, and text sinks."""
