"""Readers for raw inputs, and writers for tables and exports."""
