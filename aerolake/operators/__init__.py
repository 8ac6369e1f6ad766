"""Building blocks: cleaning, gold tables, reports, quality and profiles."""
