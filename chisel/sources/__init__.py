"""Sources and sinks: text-file folders, saved counts, the statistics side file."""
