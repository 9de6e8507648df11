"""Portfolio performance reports for the lender's own loans and cards."""
