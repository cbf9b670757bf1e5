"""Read-only migration reports.

A report's DataFrame parameters are named after the ``Inputs`` attributes that supply them.
"""
