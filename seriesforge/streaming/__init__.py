"""Structured Streaming jobs that update tables incrementally as files land.

Polls can arrive up to two days late and readings weeks late. Late data must not be dropped, so no
job uses a watermark. Each job stores its state in a keyed table rather than executor memory, and
the final result does not depend on arrival order, batch sizes or restarts.
"""
