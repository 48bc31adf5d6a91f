"""Readers and writers for input tables, versioned tables, CSV zones and exchange formats."""
