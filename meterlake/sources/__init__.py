"""Readers and writers for raw files, the delivery log, the processed dataset and its table."""
