"""Reading and typing the landed tables, with quarantine of unusable rows."""
