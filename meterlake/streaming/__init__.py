"""Streaming jobs. Each processes the files that have arrived since its last run, then stops.

A stream processes each path only once, so a file must be fully written before it is given the
``.parquet`` extension.
"""
