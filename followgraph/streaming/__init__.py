"""Structured Streaming jobs that keep follower counts, histograms and distances current."""
