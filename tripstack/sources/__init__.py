"""Readers and writers: trip files, zones, exchange rates, CSV and JDBC."""
