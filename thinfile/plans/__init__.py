"""Batch jobs. Each reads inputs or stored tables, runs operators, and writes to a warehouse."""
