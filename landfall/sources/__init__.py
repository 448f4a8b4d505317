"""Sources: glob manifests, line scans, watched folders and message streams."""
