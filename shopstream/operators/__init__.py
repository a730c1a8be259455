"""DataFrame-to-DataFrame operators: silver, gold, reports, quality, features."""
