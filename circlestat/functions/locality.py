"""Locality test on free-text business addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOCALITY = "palo alto"


def address_matches(address: Column, locality: str = DEFAULT_LOCALITY) -> Column:
    """True when the lower-cased address contains the lower-cased locality.

    The test is a literal substring match, so ``East Palo Alto`` and street names such
    as ``Palo Alto Ave`` match too, while a non-breaking space does not stand in for a
    space.  A null address never matches.
    """
    return F.coalesce(F.lower(address).contains(F.lower(F.lit(locality))), F.lit(False))
