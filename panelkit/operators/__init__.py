"""Reusable DataFrame operators, generic over entity key, date and measure columns."""
