"""Jobs that join applications with their history tables."""
