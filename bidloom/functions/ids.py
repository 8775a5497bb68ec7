"""Deterministic surrogate keys, stable across runs and task retries."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uses a different namespace from real domain names to avoid collisions.
UNNAMED_DOMAIN_UUID = str(uuid.uuid5(uuid.NAMESPACE_URL, "about:blank"))


def domain_uuid(name: Column | str) -> Column:
    """Return the version 5 UUID of a name in the DNS namespace (RFC 9562), matching ``uuid.uuid5``."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_DNS.bytes), F.encode(name, "UTF-8")))
    variant = F.translate(
        F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    replacement = F.concat(F.lit("$1-$2-5$3-"), variant, F.lit("$4-$5"))
    formatted = F.regexp_replace(
        digest, F.lit("(.{8})(.{4}).(.{3}).(.{3})(.{12}).{8}"), replacement
    )
    return F.coalesce(formatted, F.lit(UNNAMED_DOMAIN_UUID))


def is_name_based(uid: Column | str) -> Column:
    """Check whether a UUID is version 5, the version :func:`domain_uuid` generates."""
    return F.substring(uid, 15, 1) == "5"
