"""Incremental and streaming jobs over a landing folder of text files.

Landing files arrive over time. Structured Streaming's file source keeps, in its checkpoint,
the set of files each committed micro-batch consumed, so a restarted query neither skips nor
re-reads a file; the batch jobs here keep the same guarantee by recording what they applied.
"""
