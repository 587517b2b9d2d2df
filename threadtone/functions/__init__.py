"""Column functions for comment text, fields and dates, and their SQL counterparts."""
