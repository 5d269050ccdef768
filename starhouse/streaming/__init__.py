"""Structured Streaming versions of the ingest and fact jobs.

Deliveries land as files in a folder; each job reads that folder as a stream.
Progress lives in the query's checkpoint location, and every micro-batch writes
its output into a partition named after its batch id, replacing what a failed
earlier attempt of the same batch may have left.  A restarted query resumes
after the last committed batch, so every input row counts exactly once.
"""
