"""Batch jobs. Each reads and writes a workspace, and can be restarted at any point."""
