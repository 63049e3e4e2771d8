"""City name normalisation and Kafka topic naming."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow.defaults import TOPIC_PREFIX

# Kafka's allowed characters and maximum length for topic names.
_TOPIC_CHARACTER = "[A-Za-z0-9._-]"
_MAX_TOPIC_LENGTH = 249


def city_topic(city: Column | str = "city", prefix: str = TOPIC_PREFIX) -> Column:
    """Return the topic name for a city's readings."""
    return F.concat(F.lit(prefix), F.lower(city))


def has_legal_topic(city: Column | str = "city", prefix: str = TOPIC_PREFIX) -> Column:
    """Check that the city yields a valid Kafka topic name; false for a null or empty city."""
    pattern = rf"\A{_TOPIC_CHARACTER}{{1,{_MAX_TOPIC_LENGTH - len(prefix)}}}\z"
    return F.isnotnull(city) & F.rlike(city, F.lit(pattern))


def fold_name(name: Column | str) -> Column:
    """Normalise a name for matching: drop the district suffix, trim, lowercase and strip accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF; apply it to distinct names.
    """

    def normalise_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    @F.pandas_udf(StringType())
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise_text, na_action="ignore")

    return normalise_udf(F.trim(F.substring_index(name, ",", 1)))
