"""Exports (CSV, JSON, SQL script), versioned snapshots and keyed table merges."""
