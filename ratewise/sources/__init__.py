"""Readers and writers: table folders, CSV exports, rating streams and model bundles."""
