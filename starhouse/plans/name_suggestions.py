"""Which country a misspelt feed name, or one with an added qualifier, may mean.

Words that agree are found through their spellings with one letter left out, so that
no two vocabularies are compared word by word. Each country is then looked for only
where its rarest word stands, so "Republic" doesn't bring all republics together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import sorted_join
from ..schemas import DIM_COUNTRY

# Shorter words must be equal: one letter makes too many of them another word.
LEAST_SLIP_LENGTH = 5
# No word of a country name is longer, even where upper case makes three letters of one.
LONGEST_WORD = 3 * DIM_COUNTRY.widths["nm_country"]


def name_words(name: str) -> Column:
    """The runs of letters and digits in a name, in upper case."""
    return F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.upper(w))


def _slips(one: Column, other: Column) -> Column:
    """0 for equal words, 1 for long ones that a single letter tells apart, else NULL."""
    long_enough = F.least(F.length(one), F.length(other)) >= LEAST_SLIP_LENGTH
    return F.when(one == other, 0).when(long_enough & (F.levenshtein(one, other, 1) == 1), 1)


def _spellings(word: str) -> Column:
    """A word and, if it is long enough, the word without each of its letters in turn."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) >= LEAST_SLIP_LENGTH, F.array_distinct(F.array_append(shorter, F.col(word)))) \
        .otherwise(F.array(word))


def _agreeing_words(heard: DataFrame, known: DataFrame) -> DataFrame:
    """(heard, known) for all words of the two sides that are equal or a slip apart."""
    near = heard.filter(F.length("heard") <= LONGEST_WORD + 1).select("heard", F.explode(_spellings("heard")).alias("spelling"))
    return (sorted_join(near, known.select("known", F.explode(_spellings("known")).alias("spelling")), "spelling")
            .filter(_slips(F.col("heard"), F.col("known")).isNotNull()).select("heard", "known").distinct())


def suggest_feed_names(unmatched: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Countries whose whole name stands in an unmatched feed name, slips allowed. Those with
    the fewest slips are suggested, of these the ones with the most words, ties all."""
    names = unmatched.select("name", name_words("name").alias("said")).distinct()
    heard = names.select("name", "said", F.posexplode("said").alias("at", "heard"))
    countries = dim_country.select("nm_country", name_words("nm_country").alias("words")).distinct()
    placed = countries.select("nm_country", "words", F.posexplode("words").alias("place", "known"))

    uses = heard.groupBy("heard").agg(F.count(F.lit(1)).alias("uses"))
    agreeing = _agreeing_words(uses.select("heard"), placed.select("known").distinct())
    reach = sorted_join(agreeing, uses, "heard").groupBy("known").agg(F.sum("uses").alias("reach"))
    # A country with a word that no name holds fits nothing.
    rarest = (sorted_join(placed, reach, "known").groupBy("nm_country", "words")
              .agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("reach", "place", "known")).alias("rarest"))
              .filter(F.col("found") == F.size("words"))
              .select("nm_country", "words", "rarest.place", "rarest.known"))

    start, length = F.col("at") - F.col("place"), F.size("words")
    passage = F.slice("said", F.greatest(start, F.lit(0)) + 1, length)
    slips = F.aggregate(F.zip_with(passage, "words", _slips), F.lit(0), lambda total, s: total + s)
    fits = (sorted_join(sorted_join(rarest, agreeing, "known"), heard, "heard")
            .filter((start >= 0) & (start + length <= F.size("said")))
            .select("name", "nm_country", F.struct(slips.alias("slips"), (-length).alias("fewer_words")).alias("fit"))
            .filter("fit.slips IS NOT NULL")
            .groupBy("name", "nm_country").agg(F.min("fit").alias("fit")))
    best = (fits.groupBy("name", "fit").agg(F.count(F.lit(1)).alias("candidates"))
            .groupBy("name").agg(F.min(F.struct("fit", "candidates")).alias("best"))
            .select("name", "best.fit", "best.candidates"))
    return sorted_join(unmatched, sorted_join(fits, best, ["name", "fit"]), "name").select(
        "feed", "name", "nm_country", F.col("fit.slips").alias("slips"), "candidates", "occurrences")
