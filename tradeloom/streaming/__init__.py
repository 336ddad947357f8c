"""Structured Streaming jobs that process input files incrementally as they arrive.

Each job stores its checkpoints under ``_progress/`` in its output directory. By default, a job processes
all available data and returns; with ``every_seconds`` it keeps polling until stopped. No job uses an
event-time watermark, because reports can arrive entire periods late and must still be included.
"""
