"""Readers and writers: typed event log, gazetteer, stored stages and keyed upserts."""
