"""Domain-agnostic DataFrame operators, parameterized by keys, sort orders and aggregation specs."""
