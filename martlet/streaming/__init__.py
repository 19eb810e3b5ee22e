"""Structured Streaming jobs over the activity log.

Every job reads activity as a stream, drops replayed events by ``seq`` in streaming
state, and writes through a checkpoint so a stop and restart neither loses nor
repeats an event.
"""
