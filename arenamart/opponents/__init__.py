"""Opponent analytics: head-to-head records, collusion rings, rankings and skill ratings."""
