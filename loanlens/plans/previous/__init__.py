"""Jobs that process previous applications to this lender."""
