"""DataFrame-to-DataFrame operators of chi-square term selection."""
