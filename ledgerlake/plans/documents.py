"""Queries over nested film documents: movies, comments and theaters.

Documents are rows with struct and array columns. Filters on top-level and
nested fields (``awards.wins``, ``imdb.rating``, ``location.address.state``)
are plain column predicates, so Parquet pushes them down and reads only the
nested leaves a query touches. Array membership uses ``array_contains``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def _has(array: str, value: str):
    """Array membership; a NULL array matches nothing."""
    return F.coalesce(F.array_contains(F.col(array), value), F.lit(False))


def count_comedies(spark: SparkSession, source: str, type: str = "movie",
                   genre: str = "Comedy") -> DataFrame:
    """Number of documents of a type whose genres include a genre."""
    movies = read_table(spark, source, "movies", ["type", "genres"])
    return (movies.where((F.col("type") == type) & _has("genres", genre))
            .agg(F.count(F.lit(1)).alias("documents")))


COUNT_COMEDIES_SQL = """
SELECT count(*) AS documents FROM movies WHERE type = 'movie' AND list_contains(genres, 'Comedy')"""


def films_of_year_genre_or_language(spark: SparkSession, source: str, year: int = 1932,
                                    genre: str = "Drama", language: str = "French") -> DataFrame:
    """Movies of one year that have a given genre or a given language."""
    movies = read_table(spark, source, "movies", ["movie_id", "title", "type", "year", "genres", "languages"])
    return (movies.where((F.col("type") == "movie") & (F.col("year") == year)
                         & (_has("genres", genre) | _has("languages", language)))
            .select("movie_id", "title", "year", "genres", "languages"))


FILMS_OF_YEAR_GENRE_OR_LANGUAGE_SQL = """
SELECT movie_id, title, year, genres, languages FROM movies
WHERE type = 'movie' AND year = 1932
  AND (coalesce(list_contains(genres, 'Drama'), false) OR coalesce(list_contains(languages, 'French'), false))"""


def awarded_country_films(spark: SparkSession, source: str, year_lo: int = 2012, year_hi: int = 2014,
                          wins_lo: int = 5, wins_hi: int = 9, country: str = "USA") -> DataFrame:
    """Movies of a country from a year range with award wins in a range."""
    movies = read_table(spark, source, "movies", ["movie_id", "title", "type", "year", "awards", "countries"])
    wins = F.col("awards.wins")
    return (movies.where((F.col("type") == "movie") & F.col("year").between(year_lo, year_hi)
                         & wins.between(wins_lo, wins_hi) & _has("countries", country))
            .select("movie_id", "title", "year", wins.alias("wins"), "countries"))


AWARDED_COUNTRY_FILMS_SQL = """
SELECT movie_id, title, year, awards.wins AS wins, countries FROM movies
WHERE type = 'movie' AND year BETWEEN 2012 AND 2014 AND awards.wins BETWEEN 5 AND 9
  AND list_contains(countries, 'USA')"""


def director_films_rated(spark: SparkSession, source: str, director: str = "Gusnel Maridri",
                         rating_lo: float = 7.5, rating_hi: float = 8.0) -> DataFrame:
    """Movies by one director with a rating inside an inclusive range."""
    movies = read_table(spark, source, "movies", ["movie_id", "title", "type", "year", "directors", "imdb"])
    rating = F.col("imdb.rating")
    return (movies.where((F.col("type") == "movie") & _has("directors", director)
                         & rating.between(rating_lo, rating_hi))
            .select("movie_id", "title", "year", rating.alias("rating")))


DIRECTOR_FILMS_RATED_SQL = """
SELECT movie_id, title, year, imdb.rating AS rating FROM movies
WHERE type = 'movie' AND list_contains(directors, 'Gusnel Maridri') AND imdb.rating BETWEEN 7.5 AND 8"""

DEFAULT_EMAIL_PATTERN = "fans.example"


def count_matching_comments(spark: SparkSession, source: str,
                            pattern: str = DEFAULT_EMAIL_PATTERN) -> DataFrame:
    """One global count of comments whose e-mail matches a regex (unanchored)."""
    comments = read_table(spark, source, "movie_comments", ["email"])
    return comments.agg(F.count_if(F.col("email").rlike(pattern)).alias("comments"))


COUNT_MATCHING_COMMENTS_SQL = """
SELECT count(*) FILTER (WHERE regexp_matches(email, 'fans.example')) AS comments FROM movie_comments"""


def comments_per_email(spark: SparkSession, source: str,
                       pattern: str = DEFAULT_EMAIL_PATTERN) -> DataFrame:
    """Comments per matching e-mail address, most active first."""
    comments = read_table(spark, source, "movie_comments", ["email"])
    return (comments.where(F.col("email").rlike(pattern))
            .groupBy("email").agg(F.count(F.lit(1)).alias("comments"))
            .orderBy(F.desc("comments"), "email"))


COMMENTS_PER_EMAIL_SQL = """
SELECT email, count(*) AS comments FROM movie_comments WHERE regexp_matches(email, 'fans.example')
GROUP BY email ORDER BY comments DESC, email"""


def theaters_per_zipcode(spark: SparkSession, source: str, state: str = "CD") -> DataFrame:
    """Number of theaters per postcode within one state."""
    theaters = read_table(spark, source, "theaters", ["theater_id", "location"])
    return (theaters.where(F.col("location.address.state") == state)
            .groupBy(F.col("location.address.zipcode").alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("theaters")))


THEATERS_PER_ZIPCODE_SQL = """
SELECT location.address.zipcode AS zipcode, count(*) AS theaters FROM theaters
WHERE location.address.state = 'CD' GROUP BY 1"""
