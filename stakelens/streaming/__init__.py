"""Structured Streaming jobs that process incoming snapshots and the change log.

Register entries can be corrected years later, so no job sets a watermark or drops late data.
Each job stores its tables and checkpoints in one directory. When restarted with that directory,
it resumes from its checkpoints without data loss or duplicates.
"""
