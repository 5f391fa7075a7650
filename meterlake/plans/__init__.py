"""Batch jobs that ingest, publish and maintain trip data. All are safe to interrupt and rerun."""
