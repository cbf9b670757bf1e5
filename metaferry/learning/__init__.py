"""Models trained on the audit log to prioritize resources to migrate and principals to support."""
