"""Readers and writers: CSV review files, landed store data, JSON reports, warehouse tables."""
