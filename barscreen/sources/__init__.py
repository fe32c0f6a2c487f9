"""Readers and writers: input tables, the history store, CSV folders and the quote service."""
