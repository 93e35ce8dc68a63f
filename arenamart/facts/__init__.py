"""Transformations that build the player-day, game-entry and room fact tables from the event log."""
