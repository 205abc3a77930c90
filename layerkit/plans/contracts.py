"""The quality contracts of the fourteen layered tables."""

from __future__ import annotations

from layerkit.operators.quality import TableContract
from layerkit.plans.schemas import GOLD_KEYS
from layerkit.sources.labels import LOOKUP_TABLES

AIRPORTS = TableContract("airport_codes", ("ident", "coordinates", "type", "name"), ("ident", "coordinates"))
DEMOGRAPHICS = TableContract(
    "us_city_demographic", ("city", "state", "race", "total_population"), ("city", "state", "race")
)
TEMPERATURES = TableContract(
    "world_temperature",
    ("dt", "city", "country", "latitude", "longitude"),
    ("dt", "city", "country", "latitude", "longitude"),
)
LOOKUPS = tuple(TableContract(name, ("code", "value"), ("code", "value")) for name in LOOKUP_TABLES.values())
BRONZE_ARRIVALS = TableContract("i94_immigration", ("cicid", "i94yr", "arrdate"), ("cicid",))
SILVER_ARRIVALS = TableContract(
    "i94_immigration",
    (
        "cicid",
        "i94yr",
        "arrdate",
        "i94cit_value",
        "i94res_value",
        "i94port_value",
        "i94mode_value",
        "i94visa_value",
    ),
    ("cicid",),
)
GOLD = TableContract("grouped_immigration_data", GOLD_KEYS + ("count",), GOLD_KEYS)

#: Contracts per layer, in table order.
BRONZE = (AIRPORTS, DEMOGRAPHICS, TEMPERATURES, *LOOKUPS, BRONZE_ARRIVALS)
SILVER = (AIRPORTS, DEMOGRAPHICS, TEMPERATURES, SILVER_ARRIVALS)
GOLD_LAYER = (GOLD,)
