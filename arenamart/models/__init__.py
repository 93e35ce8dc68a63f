"""Prediction and scoring models. Each trains only on events up to its cutoff; later events are for evaluation only."""
