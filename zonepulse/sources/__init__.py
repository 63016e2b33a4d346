"""Readers and writers for trip files, message topics, zone lists and stored tables."""
