"""Composed jobs: cleaning, sentiment and theme runs, warehouse loads and digests."""
