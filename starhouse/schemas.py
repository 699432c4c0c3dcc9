"""Warehouse table specifications: columns, keys, required columns and widths."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, str]]
    key: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    widths: dict[str, int] = field(default_factory=dict)
    references_country: bool = False
    comment: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def decimals(self) -> dict[str, tuple[int, int]]:
        out = {}
        for c, t in self.columns:
            if t.startswith("decimal("):
                p, s = t[len("decimal("):-1].split(",")
                out[c] = (int(p), int(s))
        return out


M = "decimal(10,4)"

STG_HAPPINESS = TableSpec("stg_happiness", [
    ("rank_geral", "int"), ("country_name", "string"), ("region", "string"),
    ("happiness_score", "decimal(6,3)"), ("standard_error", "decimal(8,5)"),
    ("gdp_per_capita", "decimal(6,3)"), ("social_support", "decimal(6,3)"),
    ("life_expectancy", "decimal(6,3)"), ("freedom", "decimal(6,3)"),
    ("generosity", "decimal(6,3)"), ("corruption_percept", "decimal(6,3)"),
    ("dystopia_residual", "decimal(6,5)")],
    widths={"country_name": 100, "region": 100},
    comment="2015 happiness survey, one row per CSV record")

STG_WORLD_BANK = TableSpec("stg_world_bank", [
    ("id", "bigint"), ("source", "string"), ("json_data", "string"), ("load_date", "timestamp")],
    key=["id"], widths={"source": 100},
    comment="Indicator API responses, one row per top-level JSON element")

STG_MONDIAL_XML = TableSpec("stg_mondial_xml", [
    ("id", "bigint"), ("fonte", "string"), ("dados_xml", "string"), ("dt_carga", "timestamp")],
    key=["id"], widths={"fonte": 100},
    comment="Pruned geography documents, one row per document")

DIM_COUNTRY = TableSpec("dim_country", [
    ("id_country", "bigint"), ("nm_country", "string"), ("region", "string")],
    key=["id_country"], required=["id_country", "nm_country"],
    widths={"nm_country": 120, "region": 60},
    comment="Countries of the geography feed with their survey region")

DIM_LANGUAGE = TableSpec("dim_language", [("id_country", "bigint"), ("nm_language", "string")],
                         key=["id_country", "nm_language"],
                         required=["id_country", "nm_language"], widths={"nm_language": 60},
                         references_country=True, comment="First listed language per country")

DIM_RELIGION = TableSpec("dim_religion", [("id_country", "bigint"), ("nm_religion", "string")],
                         key=["id_country", "nm_religion"],
                         required=["id_country", "nm_religion"], widths={"nm_religion": 120},
                         references_country=True, comment="First listed religion per country")

DIM_ORGANIZATION = TableSpec("dim_organization", [
    ("id_organization", "bigint"), ("id_country", "bigint"), ("nm_organization", "string")],
    key=["id_organization", "id_country"], required=["id_organization", "id_country"],
    widths={"nm_organization": 120}, references_country=True,
    comment="Organization and member country pairs")

DIM_AIRPORT = TableSpec("dim_airport", [
    ("id_airport", "bigint"), ("id_country", "bigint"), ("nm_airport", "string")],
    key=["id_airport"], required=["id_airport", "id_country"], widths={"nm_airport": 120},
    references_country=True, comment="Named airports of known countries")

DIM_SEA = TableSpec("dim_sea", [
    ("id_sea", "bigint"), ("id_country", "bigint"), ("nm_sea", "string")],
    key=["id_sea", "id_country"], required=["id_sea", "id_country"], widths={"nm_sea": 60},
    references_country=True, comment="Sea and bordering country pairs")

# Loaded on request, not by a full build.
DIM_CITY = TableSpec("dim_city", [
    ("id_city", "bigint"), ("id_country", "bigint"), ("nm_province", "string"), ("nm_city", "string"),
    ("population", "bigint")],
    key=["id_city"], required=["id_city", "id_country", "nm_city"], references_country=True,
    comment="Cities of known countries, with the province around them")

FT_COUNTRY_METRICS = TableSpec("ft_country_metrics", [
    ("id_country", "bigint"), ("year", "int"), ("population", "bigint"),
    ("happiness_score", M), ("economy_score", M), ("freedom_score", M), ("gov_corruption", M),
    ("generosity_score", M), ("health_score", M), ("family_score", M),
    ("dystopia_compare_score", M), ("infant_mortality_pct", M), ("unemployment_pct", M),
    ("inflation_pct", M)],
    key=["id_country", "year"], required=["id_country", "year"], references_country=True,
    comment="2015 survey scores with population and economic rates")

FT_WEATHER_METRICS = TableSpec("ft_weather_metrics", [
    ("id_country", "bigint"), ("year", "int"), ("avg_air_quality", M),
    ("avg_precipitation", "decimal(24,10)")],
    key=["id_country", "year"], required=["id_country", "year"], references_country=True,
    comment="Largest yearly air quality (ug/m3) and precipitation (mm/year) readings")

STAGING_TABLES = [STG_HAPPINESS, STG_WORLD_BANK, STG_MONDIAL_XML]
DIMENSIONS = [DIM_COUNTRY, DIM_LANGUAGE, DIM_RELIGION, DIM_ORGANIZATION, DIM_AIRPORT, DIM_SEA]
FACTS = [FT_COUNTRY_METRICS, FT_WEATHER_METRICS]
STAR_TABLES = DIMENSIONS + FACTS
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in WAREHOUSE_TABLES}
