"""Readers and writers: declared-schema table scans, dataset bundles and the prediction log."""
