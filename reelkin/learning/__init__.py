"""Models trained on the catalog and the request logs."""
