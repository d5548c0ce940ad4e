"""Incremental jobs built on Structured Streaming.

Each job processes the files that have arrived since its last run against the same ``target``,
updates its stored tables and returns their current contents. No job sets a watermark, so late data
is never dropped.
"""
