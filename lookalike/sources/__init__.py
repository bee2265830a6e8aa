"""Readers, validators and writers for the raw banking feeds."""
