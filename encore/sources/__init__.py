"""Readers for play-count tables."""

from encore.sources.plays import (
    HOLDOUT_SPLITS,
    PLAY_SCHEMA,
    SPLITS,
    read_holdouts,
    read_interactions,
    read_plays,
    read_split,
    split_path,
    to_ratings,
    usable,
)

__all__ = [
    "HOLDOUT_SPLITS",
    "PLAY_SCHEMA",
    "SPLITS",
    "read_holdouts",
    "read_interactions",
    "read_plays",
    "read_split",
    "split_path",
    "to_ratings",
    "usable",
]
