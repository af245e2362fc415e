"""Column-level building blocks: parsing, tokenizing, JSON, dates, rendering."""
