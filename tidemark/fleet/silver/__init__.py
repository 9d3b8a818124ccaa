"""Silver layer: history and current-state tables built from the bronze feeds."""
