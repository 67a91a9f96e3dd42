"""Streaming jobs that update tables incrementally from newly landed files instead of reprocessing full exports.

Each run processes the files that arrived since the previous run and then stops, so it can be scheduled. Exports can
arrive weeks late and must still be included, so no watermarks are used. Every job produces the same table as its
batch equivalent, regardless of how the rows are split across files and micro-batches.
"""
