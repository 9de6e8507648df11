"""Jobs that process instalment payments, the largest input table."""
