"""Jobs that process monthly snapshots of point-of-sale and cash loans."""
