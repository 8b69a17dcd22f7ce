"""lineworks: batch and streaming analytics over landed text files, built on Spark DataFrames.

The library reads line-oriented text (one row per line, keyed by the file and the byte
offset of the line) and turns it into word counts, deduplicated lines, ranked and sharded
numbers, score averages, genealogy joins and graph walks, registry joins, file profiles and
incremental loads. Every operator takes and returns a DataFrame and is expressed with
built-in Spark SQL expressions, so Catalyst plans, prunes and pushes down all of it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
