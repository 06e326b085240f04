"""Continuous loads with Structured Streaming.

Staged batches are read as file streams from the landed staging folders
(``<root>/<staged table>/load_date=<date>/``).  Each micro-batch hands its load
dates to the same warehouse step the batch jobs use, so a stream and a daily
job leave identical tables.  Progress lives in two places that agree: the
stream's checkpoint (which files were consumed) and the warehouse's
completed-load markers (which loads were applied).  A micro-batch replayed
after a restart skips loads already marked complete, so no load is applied
twice or skipped.
"""
