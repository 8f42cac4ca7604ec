"""Structured Streaming versions of the incremental jobs.

Streams read landed complaint files with the declared schema, keep their running state in the
streaming checkpoint, and write each micro-batch through :class:`EpochSink`, whose outputs are
committed per epoch, so a replayed epoch never doubles a result.
"""

from starweave.streaming.sink import EpochSink, complaint_stream

__all__ = ["EpochSink", "complaint_stream"]
