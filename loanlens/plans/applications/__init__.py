"""Jobs that process current loan applications."""
