"""DataFrame-to-DataFrame analyses. Operators work per meter and treat NaN and infinite values as missing."""
