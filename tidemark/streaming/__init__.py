"""Structured Streaming jobs over the shop's arriving feed files.

Every job reads a folder of Parquet files as a stream with a declared schema, keeps
its progress and state in a checkpoint folder (so it resumes after a stop without
losing or repeating input) and writes to a sink that stays correct when a
micro-batch is replayed.
"""
