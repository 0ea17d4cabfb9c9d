"""Model training, storage, scoring and diagnostics. Only parameters and metrics are collected."""
