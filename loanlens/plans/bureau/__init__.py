"""Jobs that process credit bureau records of loans from other lenders."""
