"""Column expressions that extract movie attributes from titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(title: Column) -> Column:
    """Extract the year from the last ``(YYYY)`` in a title, or null if there is none."""
    years = F.regexp_extract_all(title, F.lit(r"\(([0-9]{4})\)"), 1)
    return F.try_element_at(years, F.lit(-1)).cast("int")


def title_initial(title: Column) -> Column:
    """Return the uppercase initial, ignoring leading spaces, or ``#`` if it is not A to Z."""
    letter = F.regexp_extract(title, r"\A *+([A-Za-z])", 1)
    return F.when(letter != "", F.upper(letter)).otherwise("#")


def genre_names(genres: Column) -> Column:
    """Split a ``|``-delimited genre list into distinct, trimmed, non-empty names."""
    names = F.transform(F.split(genres, r"\|"), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))
