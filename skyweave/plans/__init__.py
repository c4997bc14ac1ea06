"""Jobs and the catalogue of runnable queries."""
