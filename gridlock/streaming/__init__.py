"""Structured Streaming jobs over the incident export and the status-update feed.

Every stream runs with a checkpoint folder that is stable for a given input,
so a restarted job resumes where it stopped: the file source never re-reads a
committed file, state (seen ids, latest update per incident, running counts)
is restored from the checkpoint, and sinks are either the exactly-once file
sink or append-only change logs whose readers are idempotent.
"""
