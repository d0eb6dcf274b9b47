"""Structured Streaming versions of the incremental jobs.

* :func:`~litspark.streaming.pages.stream_works` and
  :func:`~litspark.streaming.pages.stream_rejected_pages` append to file sinks, whose commit
  log makes each micro-batch land exactly once across restarts.
* :func:`~litspark.streaming.state.stream_retry_outcomes` and
  :func:`~litspark.streaming.state.stream_resume_state` keep one row per key: they write each
  micro-batch's changed rows to a change log, and the kept table is the newest row per key.
"""
