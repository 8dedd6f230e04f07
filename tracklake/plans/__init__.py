"""Multi-step jobs: the ingest pipeline, dashboard publishing and the popularity model."""
