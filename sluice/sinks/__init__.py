"""Outputs: labelled routes, dated text archives, topics and JDBC tables."""
