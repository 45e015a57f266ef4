"""DataFrame operators: scoring, geography, linkage, duplicates, density,
page extraction and audits."""
