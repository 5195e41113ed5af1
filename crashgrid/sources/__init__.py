"""Scans and sinks: raw records, partitioned layers, reports, summaries and text exports."""
