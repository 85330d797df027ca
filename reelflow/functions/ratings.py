"""Column expressions over ratings: validity, z-scores, hash split, UTC days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(rating: str | Column = "rating") -> Column:
    """True when the rating is neither null nor NaN."""
    r = _c(rating)
    return r.isNotNull() & ~F.isnan(r)


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True when the rating is a star value: 0.5 .. 5.0 in half steps.

    Null and NaN give False (never null), so the result can be used directly
    as a filter or a count condition.
    """
    r = _c(rating)
    valid = (is_number(r) & (r >= config.MIN_STARS) & (r <= config.MAX_STARS)
             & (F.floor(r * 2) == r * 2))
    return F.coalesce(valid, F.lit(False))


def rating_problem(rating: str | Column = "rating") -> Column:
    """Why a rating is not a valid star value, or null when it is valid."""
    r = _c(rating)
    return (F.when(~is_number(r), F.lit("missing_rating"))
            .when((r < config.MIN_STARS) | (r > config.MAX_STARS), F.lit("rating_out_of_range"))
            .when(F.floor(r * 2) != r * 2, F.lit("rating_off_grid")))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def split_bucket(user: str | Column = "user_id", movie: str | Column = "movie_id",
                 seed: int = config.SEED) -> Column:
    """Reproducible bucket 0..9 of a (user, movie) pair.

    The first 8 hex digits of the MD5 of ``"user:movie:seed"``, read as an
    unsigned integer, modulo 10.  Every row of one pair lands in one bucket,
    and the bucket depends on nothing but the pair, so the split needs no
    shuffle and is stable across runs and partitionings.
    """
    text = F.concat_ws(":", _c(user).cast("string"), _c(movie).cast("string"), F.lit(str(seed)))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(10))


def split_name(bucket: Column) -> Column:
    """'train' for buckets 0-5, 'validation' for 6-7, 'test' for 8-9."""
    train = config.SPLIT_TRAIN_BUCKETS
    val = train + config.SPLIT_VALIDATION_BUCKETS
    return (F.when(bucket < train, F.lit("train"))
            .when(bucket < val, F.lit("validation"))
            .otherwise(F.lit("test")))


def rating_moments(ratings: DataFrame, rating: str = "rating") -> tuple[float | None, float | None]:
    """Mean and population standard deviation of the non-null, non-NaN ratings.

    One global aggregate with map-side partial sums; two numbers come back to
    the driver, so they can be reported and used as literals.
    """
    row = (ratings.where(is_number(rating))
           .agg(F.avg(rating).alias("mu"), F.stddev_pop(rating).alias("sigma"))
           .first())
    return row["mu"], row["sigma"]


def zscore(rating: str | Column, mu: float | None, sigma: float | None) -> Column:
    """z = (rating - mu) / sigma; 0 when sigma is 0; null for null or NaN ratings."""
    r = _c(rating)
    if mu is None:
        return F.lit(None).cast("double")
    if not sigma:
        z = F.lit(0.0)
    else:
        z = (r - F.lit(float(mu))) / F.lit(float(sigma))
    return F.when(is_number(r), z).cast("double")
