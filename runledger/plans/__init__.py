"""End-to-end jobs: ingest, reports, rebuilds and backfills.

``runledger.plans.catalog`` exposes every job as a function of
``(spark, data_dir)`` over a folder holding ``bus_events``,
``run_snapshots`` and ``job_runs`` Parquet tables.
"""
