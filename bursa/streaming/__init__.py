"""Incremental versions of the jobs on Structured Streaming.

Sources are folders of landed files read in arrival order; sinks are
checkpointed so that a stop and restart resumes after the last committed
micro-batch, neither dropping nor repeating input.
"""
