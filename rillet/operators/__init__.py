"""DataFrame-to-DataFrame operators: windows, ranking, joins, scans, sequences."""
