"""DataFrame operators of the profile job: keyed records, joins, the fold and its variants."""
