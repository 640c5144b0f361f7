"""Column expressions: parsing the publisher's text, normalising names, rendering values."""
