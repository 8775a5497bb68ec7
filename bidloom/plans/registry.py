"""Join and filter fact tables against the domain registry and the device table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.predicates import not_null
from bidloom.operators.joins import lookup_join, sieve
from bidloom.tables import DOMAIN_REGISTRY

BLOOM_BITS_PER_REGISTRY_ROW = 16


def get_registered_domains(registry: DataFrame) -> DataFrame:
    """Return the distinct registered domain names."""
    return registry.where(not_null("domain_name")).select("domain_name").distinct()


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows whose domain is registered, without duplicating them."""
    return lookup_join(df, get_registered_domains(registry), "domain_name", "left_semi")


def may_be_registered(registry: DataFrame) -> Column:
    """Return a Bloom filter predicate for registered domains. It avoids a join but allows a few false positives."""
    domain_hash = F.hash("domain_name")
    hashes = registry.where(not_null("domain_name")).select(domain_hash)
    return sieve(hashes, domain_hash, BLOOM_BITS_PER_REGISTRY_ROW * registry.count())


def filter_unregistered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows whose domain name is non-null and missing from the registry."""
    named = df.where(not_null("domain_name"))
    return lookup_join(
        named, get_registered_domains(registry), "domain_name", "left_anti"
    )


def get_registry_weights(registry: DataFrame) -> DataFrame:
    """Count each domain's distinct ``registry_rows``, the weight that the reporting table applies to its fact rows."""
    return (
        _deduplicate_registry(registry)
        .groupBy("domain_name")
        .agg(F.count("*").alias("registry_rows"))
    )


def get_registry_counts(registry: DataFrame) -> DataFrame:
    """Count each domain's distinct ``registry_rows`` and ``identities`` (pairs of id and app name)."""
    identities = (
        _deduplicate_registry(registry).groupBy("domain_name", "id", "app_name").count()
    )
    return identities.groupBy("domain_name").agg(
        F.sum("count").alias("registry_rows"), F.count("*").alias("identities")
    )


def get_registry_identities(registry: DataFrame) -> DataFrame:
    """Return one row per domain, ``domain_id`` (as a string) and ``app_name``, with the domain's ``registry_rows``."""
    named = registry.where(not_null("domain_name"))
    identities = named.selectExpr(
        "domain_name", "string(id) AS domain_id", "app_name"
    ).distinct()
    # Most domains have a single registry row, so excluding them makes the join much smaller.
    multi_row_domains = get_registry_weights(registry).where("registry_rows > 1")
    return lookup_join(identities, multi_row_domains, "domain_name", "left").fillna(
        {"registry_rows": 1}
    )


def decode_devices(
    fact: DataFrame, devices: DataFrame, flag_repeats: bool = False
) -> DataFrame:
    """Look up ``device_type`` by device id, producing one row per distinct name and null for unknown ids.

    With ``flag_repeats``, ``is_repeat`` is true on all but one of the output rows for each input row.
    """
    device_names = devices.selectExpr(
        "id AS device_type_id", "type_name AS device_type"
    ).distinct()
    if flag_repeats:
        device_window = Window.partitionBy("device_type_id").orderBy("device_type")
        device_names = device_names.withColumn(
            "is_repeat", F.row_number().over(device_window) > 1
        )
    return lookup_join(fact, device_names, "device_type_id", "left")


def _deduplicate_registry(registry: DataFrame) -> DataFrame:
    return (
        registry.where(not_null("domain_name"))
        .selectExpr(*DOMAIN_REGISTRY.columns)
        .distinct()
    )
