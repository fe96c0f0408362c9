"""Structured Streaming jobs.

Pings can arrive days late and none may be dropped, so no job uses a watermark. Spark's state store
holds only small aggregates: one row per vehicle, or per district and window. State that grows with
ping volume is stored in day-partitioned tables, and each micro-batch reads only the affected days.
Every sink is idempotent, so replaying a batch after a restart neither loses nor duplicates data.
"""
