"""Multi-step plans: incremental refreshes, exports and the full pipeline."""
