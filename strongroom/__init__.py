"""Insert-only Data Vault warehouses on Apache Spark."""

from strongroom.functions.hashing import HashConfig
from strongroom.model import BusinessSatellite, Hub, Link, Satellite
from strongroom.plans.loading import Offer, load_vault
from strongroom.sources.store import Store

__all__ = [
    "BusinessSatellite",
    "HashConfig",
    "Hub",
    "Link",
    "Offer",
    "Satellite",
    "Store",
    "load_vault",
]
