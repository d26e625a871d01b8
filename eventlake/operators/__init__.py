"""DataFrame-to-DataFrame building blocks: windows, joins, ordered scans, patterns."""
