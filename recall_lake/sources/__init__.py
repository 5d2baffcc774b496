"""Readers and writers: feed tables, bronze object listings and JSON envelopes."""
