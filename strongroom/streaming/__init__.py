"""Structured Streaming versions of the batch jobs.

No watermarks are used: a vault must retain a key however long it is inactive. State is kept in
the store's own tables rather than in executor memory, so it is shared with batch runs and
hot keys are distributed across tasks just as they are in batch.
"""
