"""Small scalar rules on snapshot fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre used when a song lists none; one past the 36 real genres.
NO_GENRE = 36


def language_subtag(language: Column) -> Column:
    """Text before the first '-', or the whole text: 'en-US' gives 'en'; case is kept."""
    return F.substring_index(language, "-", 1)


def first_genre(genres: Column, missing: int = NO_GENRE) -> Column:
    """First element of the genre list, or ``missing`` when the list is null or empty."""
    return F.coalesce(F.try_element_at(genres, F.lit(1)), F.lit(missing).cast("long"))
