"""Readers of the landed tables (declared schemas), CSV and local frames; the table writer."""
