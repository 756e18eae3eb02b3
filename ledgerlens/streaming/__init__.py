"""Streaming versions of the jobs: the raw feeds arrive as file streams and
stored tables are kept current after every micro-batch."""
