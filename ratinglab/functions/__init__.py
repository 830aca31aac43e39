"""Column expressions shared by every job."""

from ratinglab.functions.columns import (
    FOLD_TEST,
    FOLD_TRAIN,
    FOLD_VALIDATION,
    GENRE_VOCABULARY,
    PENALTY_GRID,
    RATING_SCALE,
    clean_tags,
    fixed_fold,
    is_on_scale,
    rated_at,
    release_year,
    row_hash,
    tagset_of,
    utc_year,
)

__all__ = [
    "FOLD_TEST",
    "FOLD_TRAIN",
    "FOLD_VALIDATION",
    "GENRE_VOCABULARY",
    "PENALTY_GRID",
    "RATING_SCALE",
    "clean_tags",
    "fixed_fold",
    "is_on_scale",
    "rated_at",
    "release_year",
    "row_hash",
    "tagset_of",
    "utc_year",
]
