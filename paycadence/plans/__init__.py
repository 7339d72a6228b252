"""Composed jobs: lazy layers, the validated refresh, incremental upserts, exports and named jobs."""
