"""Jobs that process monthly credit card snapshots."""
