"""DataFrame-to-DataFrame operators over journal, CPU and lake tables."""
