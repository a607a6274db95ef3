"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` expression, so the work
stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale of the service: half stars from 0.5 to 5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Genre token that marks a movie without genres; it is an ordinary token in
# profiles but is left out of the model frame's flags.
NO_GENRES = "(no genres listed)"

# The genre whose presence is the model's binary Drama feature.
DRAMA = "Drama"

# Seed text that starts the split hash of the outer holdout.
HOLDOUT_SEED = "1"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a non-null rating on the half-star scale."""
    r = col_of(rating)
    return r.isNotNull() & r.isin(*RATING_SCALE)


def title_year(title: str | Column = "title") -> Column:
    """Release year as the four characters before the title's final character.

    Positional and unchecked, clipped to the title: ``'Harbor (1994)'`` gives
    ``'1994'``, ``'Harbor (1994) '`` gives ``'994)'`` and ``'abc'`` gives
    ``'ab'``.  Spark counts characters, not bytes.  A null title gives null.
    """
    return F.substring(col_of(title), -5, 4)


def round_to_grid(x: str | Column, k: int) -> Column:
    """Round to the nearest 1/k, halves going to the even multiple (3.25 -> 3.0 for k=2)."""
    return F.bround(col_of(x).cast("double") * k, 0) / F.lit(float(k))


def genre_tokens(genres: str | Column = "genres") -> Column:
    """Cut a genre list at every '|', exactly; '' is one empty token; null stays null."""
    return F.split(col_of(genres), r"\|", -1)


def drama_flag(genres: str | Column = "genres") -> Column:
    """1 when 'Drama' is one of the exact, case-sensitive tokens, else 0 (also for null)."""
    return F.coalesce(F.array_contains(genre_tokens(genres), DRAMA), F.lit(False)).cast("int")


def split_hash(user_id: str | Column, movie_id: str | Column, ts: str | Column, seed: str = HOLDOUT_SEED) -> Column:
    """Lowercase hex MD5 of 'seed|user_id|movie_id|ts'; the '|ts' part is left out for a null ts."""
    return F.md5(F.concat_ws("|", F.lit(seed), col_of(user_id).cast("string"),
                             col_of(movie_id).cast("string"), col_of(ts).cast("string")))


def plain_long(text: str | Column) -> Column:
    """A plain decimal digit string read as a signed 64-bit integer, else null."""
    t = col_of(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def rating_text(rating: str | Column = "rating") -> Column:
    """A rating as text: a whole number without decimals ('4'), otherwise one decimal ('3.5')."""
    r = col_of(rating)
    return F.when(r == F.floor(r), F.floor(r).cast("bigint").cast("string")).otherwise(
        F.format_string("%.1f", r))


def utc_year(ts: str | Column = "ts") -> Column:
    """UTC calendar year of epoch seconds, in any session time zone; null outside the years 1 to 9999."""
    t = col_of(ts)
    return F.when(t.between(-62135596800, 253402300799), F.year(F.date_from_unix_date(F.floor(t / 86400).cast("int"))))
