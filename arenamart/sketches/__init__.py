"""Approximate metrics from small, mergeable sketches, for cases where recomputing from the log is too expensive."""
