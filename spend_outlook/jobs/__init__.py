"""Idempotent jobs on a customer's stored tables. Each can be retried after a failure without data loss or duplicates.

Each module ends with sandbox runs of its jobs: queries that take a session and ``tables``, run the real job on a copy
in scratch storage, and return its stored output. The ``sql/`` directory contains the reference SQL for those results.
"""
