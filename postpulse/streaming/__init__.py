"""Structured Streaming jobs.

``start_<job>`` starts a job's queries on any stream. ``<job>(spark, data_dir)`` replays a stored
table through the same queries and returns their output. ``sql/`` defines each final result as an
equivalent batch query, which the tests compare against the replay.
"""
