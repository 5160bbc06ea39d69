"""Bounded-size models with distributed training and inference over the archive."""
