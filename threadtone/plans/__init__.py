"""Query plan helpers for balanced jobs at scale: salted joins, running totals, scratch tables."""
