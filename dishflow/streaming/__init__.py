"""Structured Streaming: micro-batches folded into keyed tables, resumable
from a checkpoint, with no event-time cutoff."""
