"""Readers and writers: input tables, downloaded files and published outputs."""
