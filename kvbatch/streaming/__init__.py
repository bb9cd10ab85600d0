"""Incremental versions of the batch jobs: Structured Streaming over landing
folders, with progress saved in a checkpoint so a restart neither loses nor
repeats records."""
