"""Repairing the misspellings and gaps that split one state or category into several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    struct,
    translate,
    trim,
    upper,
    when,
)

from ordertrail.session import materialize
from ordertrail.warehouse.star import get_zip_city_and_state

# Accented letters, and the plain letters that they fold to.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"

_ZIP_DIGITS = 5


def normalize_name(name: str) -> Column:
    """A name without regard to case, surrounding blanks or accents, composed or not."""
    return regexp_replace(
        translate(lower(trim(name)), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )


def _normalize_state_code(state: str) -> Column:
    return nullif(upper(trim(state)), lit(""))


def get_canonical_spellings(names: DataFrame) -> DataFrame:
    """For each `folded` form in the column `name`, the `spelling` that all rows use most.

    Stray blanks and decomposed accents are always mistakes, so such spellings rank last.
    """
    name = col("name")
    untidy = (name != trim(name)) | name.rlike(r"\p{M}")
    standing = struct(untidy, -col("count"), name)
    counted = names.filter(name.isNotNull()).groupBy(name).count()
    usual = F.min(standing)["name"].alias("spelling")
    return counted.groupBy(normalize_name("name").alias("folded")).agg(usual)


def repair_addresses(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers with mended addresses, and in `repairs` the parts that changed, or null.

    Zip prefixes get their leading zeros back and states their standard form. A missing state or
    city is the commonest one at the prefix's address points. Every city then takes the spelling
    that is usual among all customers and points. Nothing changes by more than its spelling.
    """
    zip_prefix = col("customer_zip_code_prefix")
    too_short = zip_prefix.rlike(rf"\A\d{{1,{_ZIP_DIGITS - 1}}}\z")
    whole_zip = when(too_short, lpad(zip_prefix, _ZIP_DIGITS, "0")).otherwise(
        zip_prefix
    )
    cities = customers.select("customer_city").union(
        geolocation.select("geolocation_city")
    )
    # Stored, these two can be broadcast if they prove small, and a hot key split if they do not.
    locations = materialize(get_zip_city_and_state(geolocation))
    spellings = materialize(get_canonical_spellings(cities.toDF("name")))
    located = (
        customers.join(locations, whole_zip == col("zip_code_prefix"), "left")
        .withColumn("city", coalesce("customer_city", "city"))
        .join(spellings, normalize_name("city") == col("folded"), "left")
    )
    mended = {
        "zip_code_prefix": whole_zip,
        "city": col("spelling"),
        "state": coalesce(
            _normalize_state_code("customer_state"), _normalize_state_code("state")
        ),
    }
    changed = [
        when(~value.eqNullSafe(col(f"customer_{part}")), part)
        for part, value in mended.items()
    ]
    return located.select(
        "customer_id",
        "customer_unique_id",
        *(value.alias(f"customer_{part}") for part, value in mended.items()),
        nullif(concat_ws(",", *changed), lit("")).alias("repairs"),
    )


def repair_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Products with a misspelt category respelt as in the translations, so that it translates.

    A spelling that fits several known categories is left alone.
    """
    category = "product_category_name"
    spellings = (
        translations.groupBy(normalize_name(category).alias("folded"))
        .agg(F.min(category).alias("known"), F.max(category).alias("other"))
        .filter(col("known") == col("other"))
    )
    matched = products.join(
        spellings, normalize_name(category) == col("folded"), "left"
    )
    return matched.withColumn(category, coalesce("known", category)).select(
        *products.columns
    )
