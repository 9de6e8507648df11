"""Jobs that apply the shared operators to commerce data: customers, orders and event logs."""
