"""Community-district keys and shapes, and the joins that hang facts on them.

A district appears under three keys: a text code such as ``K07`` (borough
letter and zero-padded number) used by the benefit facts, an integer such as
``307`` (borough number, then the zero-padded number) used by shapes and by
the tree census, and the (borough, number) pair of the district list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicframe.functions import concat_key, parse_decimal_trunc, recode, zero_pad

# Borough name to the letter of its district codes.
BOROUGH_LETTER = {"Bronx": "B", "Brooklyn": "K", "Manhattan": "M", "Queens": "Q", "Staten Island": "S"}
# Borough name to the borough number used in shape ids and the tree census.
BOROUGH_NUMBER = {"Manhattan": "1", "Bronx": "2", "Brooklyn": "3", "Queens": "4", "Staten Island": "5"}


def district_keys(districts: DataFrame) -> DataFrame:
    """Every district row with its join keys.

    ``boroughcode`` is the letter of the exact borough text (other spellings
    give null), ``cd_number2`` the last two characters of ``'00'`` followed
    by the number, ``cd`` the letter and padded number, and ``boro_cd`` the
    integer of the borough number followed by the padded number.
    """
    letter = recode("borough", BOROUGH_LETTER)
    padded = zero_pad("cd_number", 2)
    number = recode("borough", BOROUGH_NUMBER)
    return districts.select(
        "borough",
        "cd_number",
        "cd_name",
        letter.alias("boroughcode"),
        padded.alias("cd_number2"),
        concat_key(letter, padded).alias("cd"),
        concat_key(number, padded).try_cast("int").alias("boro_cd"),
    )


def shape_ids(boundaries: DataFrame) -> DataFrame:
    """Shapes with ``borough_cd_id`` read as an integer; ids that are not numbers give null."""
    return boundaries.withColumn("borough_cd_id", parse_decimal_trunc("borough_cd_id").try_cast("int"))
