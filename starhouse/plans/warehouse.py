"""Warehouse builds: stage, shred, load, validate and publish atomically.

Layout under the warehouse root::

    runs/<run_id>/<table>/     Parquet folders written by one build
    commits/<seq>.json         manifest: table name → folder or folders, input fingerprint

A build writes only into its own new run folder. Publishing creates the next
manifest with an exclusive create, which either fully succeeds or fails; the
current warehouse is the highest-numbered manifest. A build that stops
midway leaves an unreferenced run folder that no reader ever sees; a rerun
lists such folders, never reads them, and builds in a fresh one, so it
publishes exactly what one uninterrupted build publishes.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import checks
from ..session import checkpoint_dir, warehouse_root
from ..sources import elements, geo, indicators, landed, survey
from ..sources.storage import Store, write_table
from . import loads

ENTITY_TABLES = ["geo_country", "geo_organization", "geo_sea", "geo_airport"]
RECORDS_TABLE = "indicator_records"
ELEMENTS_TABLE = "geo_element"
REGION_METRICS = "mv_region_metrics"
LANDED_FILES = "landed_files"
COUNTRY_METRICS_VIEW = "vw_country_metrics"


class LoadError(RuntimeError):
    """A load found invalid input or constraint violations; nothing was published."""


def folder_list(entry: str | list[str]) -> list[str]:
    return [entry] if isinstance(entry, str) else list(entry)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:10]}"


class Warehouse:
    """A published warehouse: the current manifest and its tables."""

    def __init__(self, spark: SparkSession, root: str, database: str = "starhouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.store = Store(spark)

    @classmethod
    def for_feeds(cls, spark: SparkSession, feeds_dir: str, variant: str = "") -> "Warehouse":
        """The warehouse that holds the data of one landing folder. A ``variant`` is a
        separate warehouse over the same folder, with readers of its own."""
        slug = re.sub(r"[^a-z0-9]+", "_", feeds_dir.rstrip("/").rsplit("/", 1)[-1].lower()).strip("_")
        digest = hashlib.sha1(feeds_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
        name = f"{slug or 'feeds'}_{digest}" + (f"_{variant}" if variant else "")
        return cls(spark, f"{warehouse_root(spark)}/{name}", database=f"starhouse_{name}")

    # -- manifests ---------------------------------------------------------
    @property
    def commits_dir(self) -> str:
        return f"{self.root}/commits"

    def _commit_numbers(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self.store.list_names(self.commits_dir)
                      if re.fullmatch(r"\d+\.json", n))

    def manifest(self, number: int | None = None) -> dict | None:
        """The current manifest, or an earlier one by its number."""
        if number is None:
            numbers = self._commit_numbers()
            if not numbers:
                return None
            number = numbers[-1]
        return json.loads(self.store.read_text(f"{self.commits_dir}/{number:012d}.json"))

    def has(self, name: str) -> bool:
        m = self.manifest()
        return bool(m) and name in m["tables"]

    def latest(self) -> int | None:
        """The number of the current manifest."""
        return max(self._commit_numbers(), default=None)

    def folders(self, name: str) -> list[str]:
        """The folders that make up a published table, in the order they were added."""
        m = self.manifest()
        if not m or name not in m["tables"]:
            raise KeyError(f"table {name} is not published in {self.root}")
        return folder_list(m["tables"][name])

    def mark(self, folder: str):
        """What was noted of a published folder."""
        return self.manifest().get("marks", {}).get(folder)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders(name))

    def publish(self, run_id: str, tables: dict[str, str | list[str]], fingerprint: str,
                replace_all: bool = False, last_country_id: int | None = None,
                marks: dict | None = None, after: int | None = None) -> dict:
        """Make ``tables`` current together. With ``replace_all`` the new
        manifest holds only these tables; otherwise it carries the other
        tables of the previous manifest forward. ``last_country_id`` is the highest
        country id given so far, for updates that must not give one twice. ``marks`` notes
        what a folder holds. With ``after``, publishing fails unless that manifest is still
        the current one."""
        numbers = self._commit_numbers()
        if after is not None and numbers[-1] != after:
            raise LoadError(f"another build published {self.root} meanwhile")
        previous = self.manifest() if numbers else None
        merged = {} if replace_all or not previous else dict(previous["tables"])
        merged.update(tables)
        prints = {} if replace_all or not previous else dict(previous.get("fingerprints", {}))
        prints.update({name: fingerprint for name in tables})
        used = {f for entry in merged.values() for f in folder_list(entry)}
        noted = {**((previous or {}).get("marks", {})), **(marks or {})}
        manifest = {"run": run_id, "tables": merged, "fingerprints": prints,
                    "marks": {f: m for f, m in noted.items() if f in used},
                    "published_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
                    "previous": numbers[-1] if numbers else None,
                    "last_country_id": last_country_id or (self.manifest() or {}).get("last_country_id")}
        seq = (numbers[-1] + 1) if numbers else 1
        try:
            self.store.create_exclusive(f"{self.commits_dir}/{seq:012d}.json", json.dumps(manifest))
        except Exception as exc:
            raise LoadError(f"another build published {self.root} concurrently") from exc
        self.register_catalog(manifest)
        return manifest

    def abandoned_runs(self) -> list[str]:
        """Run folders that no manifest references: output of stopped builds."""
        referenced = set()
        for n in self._commit_numbers():
            m = json.loads(self.store.read_text(f"{self.commits_dir}/{n:012d}.json"))
            referenced.add(m["run"])
            referenced.update(f.rstrip("/").rsplit("/", 2)[-2] for p in m["tables"].values() for f in folder_list(p))
        return [r for r in self.store.list_names(f"{self.root}/runs") if r not in referenced]

    # -- catalog -----------------------------------------------------------
    def register_catalog(self, manifest: dict | None = None) -> None:
        """Point the catalog tables of this warehouse at the current folders.
        The country-metrics view is defined once over the catalog tables, so
        it follows every publish without being recreated."""
        manifest = manifest or self.manifest()
        if not manifest:
            return
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        views = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {self.database}").collect()}
        for name, entry in manifest["tables"].items():
            qualified, folders = f"{self.database}.{name}", folder_list(entry)
            if len(folders) > 1:
                # A catalog table has one folder; rows of several are shown by a view.
                if name not in views:
                    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
                parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders)
                spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {parts}")
                continue
            if name in views:
                spark.sql(f"DROP VIEW {qualified}")
            if spark.catalog.tableExists(qualified):
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folders[0]}'")
                spark.sql(f"REFRESH TABLE {qualified}")
            else:
                spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folders[0]}'")
        if "ft_country_metrics" in manifest["tables"] and "dim_country" in manifest["tables"]:
            spark.sql(COUNTRY_METRICS_VIEW_SQL.format(db=self.database))


# Named view of the country fact with the country name in place of its id.
COUNTRY_METRICS_VIEW_SQL = """
CREATE VIEW IF NOT EXISTS {db}.vw_country_metrics AS
SELECT d.nm_country AS country_name, f.year, f.population, f.happiness_score,
       f.economy_score, f.freedom_score, f.gov_corruption, f.generosity_score,
       f.health_score, f.family_score, f.dystopia_compare_score,
       f.infant_mortality_pct, f.unemployment_pct, f.inflation_pct
FROM {db}.ft_country_metrics f
LEFT JOIN {db}.dim_country d ON f.id_country = d.id_country
"""


def feeds_fingerprint(spark: SparkSession, feeds_dir: str,
                      state: landed.FeedState = landed.CURRENT) -> str:
    """Digest of the landed files (paths, sizes, modification times)."""
    store = Store(spark)
    parts = []
    for name in (state.documents, landed.INDICATOR_PAGES, state.lines):
        parts.extend(store.file_fingerprint(landed.feed_path(feeds_dir, name)))
    return hashlib.sha1(json.dumps(parts).encode("utf-8")).hexdigest()


def fail_if_any(violations: DataFrame, what: str) -> None:
    rows = [r.asDict() for r in violations.limit(10).collect()]
    if rows:
        raise LoadError(f"{what}: {len(rows)}+ violations, e.g. {rows[:5]}")


class Build:
    """One build run over a landing folder.

    Tables are produced on demand and written once into the run folder, so
    each feed is parsed once and every later step reads the written table
    (lineage is cut, and a lost executor recomputes from stored data).
    """

    def __init__(self, warehouse: Warehouse, feeds_dir: str,
                 load_time: _dt.datetime | None = None, reuse: bool = False,
                 rebuild: tuple[str, ...] = (), state: landed.FeedState = landed.CURRENT):
        """With ``reuse``, tables other than those in ``rebuild`` are taken from
        the published warehouse when they were built from the same landed
        files (same fingerprint); everything else is built in this run."""
        self.state = state
        self.reuse = reuse
        self.rebuild = set(rebuild)
        # Each load checks its own table; a full build checks the whole star once instead.
        self.check_each_load = True
        self._published = warehouse.manifest() if reuse else None
        self._fingerprint = feeds_fingerprint(warehouse.spark, feeds_dir, state) if reuse else None
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.feeds_dir = feeds_dir
        self.load_time = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.run_id = new_run_id()
        self.run_dir = f"{warehouse.root}/runs/{self.run_id}"
        self.paths: dict[str, str] = {}
        self._frames: dict[str, DataFrame] = {}
        checkpoint_dir(self.spark)

    # -- plumbing ----------------------------------------------------------
    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.run_dir}/{name}"
        write_table(df, path)
        self.paths[name] = path
        self._frames[name] = self.spark.read.parquet(path)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            published = self._published
            if (published and name not in self.rebuild and name in published["tables"]
                    and published.get("fingerprints", {}).get(name) == self._fingerprint):
                self.paths[name] = published["tables"][name]
                self._frames[name] = self.spark.read.parquet(*folder_list(self.paths[name]))
            else:
                getattr(self, f"_build_{name}")()
        return self._frames[name]

    def _fail_if_any(self, violations: DataFrame, what: str) -> None:
        fail_if_any(violations, what)

    # -- feeds -------------------------------------------------------------
    def lines(self) -> DataFrame:
        return landed.survey_lines(self.spark, self.feeds_dir, self.state)

    def pages(self) -> DataFrame:
        return landed.indicator_pages(self.spark, self.feeds_dir, self.state)

    def documents(self) -> DataFrame:
        return landed.geo_documents(self.spark, self.feeds_dir, self.state)

    def _build_landed_files(self) -> None:
        versions = [landed.file_versions(landed.GEO_DOCUMENTS, self.documents()),
                    landed.file_versions(landed.INDICATOR_PAGES, self.pages()),
                    landed.file_versions(landed.SURVEY_LINES, self.lines())]
        self._store(LANDED_FILES, versions[0].unionByName(versions[1]).unionByName(versions[2]))

    def _store_parsed(self, name: str, feed: str, parsed: DataFrame) -> DataFrame:
        """Store what was parsed from the files of ``feed``."""
        return self._store(name, parsed)

    # -- staging -----------------------------------------------------------
    def _build_survey_parsed(self) -> None:
        self._fail_if_any(survey.survey_violations(self.lines()), "survey staging")
        self._store_parsed("survey_parsed", landed.SURVEY_LINES,
                           survey.stage_survey(self.lines(), "file_path"))

    def _build_stg_happiness(self) -> None:
        self._store("stg_happiness", loads.conform(self.get("survey_parsed"), schemas.STG_HAPPINESS))

    def _build_pages_parsed(self) -> None:
        parsed = self._store_parsed("pages_parsed", landed.INDICATOR_PAGES,
                                    indicators.parse_pages(self.pages()))
        self._fail_if_any(parsed.filter(~F.col("valid")).select("page_id"),
                          "indicator staging (invalid JSON)")

    def _build_stg_world_bank(self) -> None:
        self._store("stg_world_bank", stage_world_bank(self.get("pages_parsed"), self.load_time))

    def _build_geo_pruned(self) -> None:
        pruned = self._store_parsed("geo_pruned", landed.GEO_DOCUMENTS, geo.pruned_documents(
            self.documents()).select("doc_id", "fonte", "dados_xml", "error"))
        self._fail_if_any(pruned.filter(F.col("error").isNotNull()).select("doc_id", "error"),
                          "XML staging (malformed documents)")

    def _build_stg_mondial_xml(self) -> None:
        self._store("stg_mondial_xml", stage_mondial(self.get("geo_pruned"), self.load_time))

    # -- shredding ---------------------------------------------------------
    def _build_geo_parsed(self) -> None:
        try:
            self._store_parsed("geo_parsed", landed.GEO_DOCUMENTS, geo.parse_documents(self.documents()))
        except Exception as exc:  # the parser runs in FAILFAST mode
            raise LoadError(f"XML shredding (malformed document): {exc}") from exc

    def _build_geo_element(self) -> None:
        self._store_parsed(ELEMENTS_TABLE, landed.GEO_DOCUMENTS,
                           elements.find_elements(self.documents(), ("country", "city")))

    def _entity(self, name: str) -> None:
        self._store(name, geo.ENTITY_BUILDERS[name](self.get("geo_parsed")))

    def _build_geo_country(self) -> None:
        self._entity("geo_country")

    def _build_geo_organization(self) -> None:
        self._entity("geo_organization")

    def _build_geo_sea(self) -> None:
        self._entity("geo_sea")

    def _build_geo_airport(self) -> None:
        self._entity("geo_airport")

    def _build_indicator_records(self) -> None:
        self._store(RECORDS_TABLE, indicators.records(self.get("pages_parsed")).drop("record"))

    # -- star --------------------------------------------------------------
    def _load(self, spec: schemas.TableSpec, wide: DataFrame) -> None:
        """Write the typed table into the run folder, then check the written
        rows; a failed check raises before anything can be published."""
        dim = None if spec.name == "dim_country" else self.get("dim_country")
        table = self._store(spec.name, loads.conform(wide, spec))
        if self.check_each_load:
            self._fail_if_any(table_violations(spec, table, dim), f"load of {spec.name}")

    def _build_dim_country(self) -> None:
        self._load(schemas.DIM_COUNTRY,
                   loads.load_dim_country(self.get("geo_country"), self.get("stg_happiness")))

    def _build_dim_religion(self) -> None:
        self._load(schemas.DIM_RELIGION,
                   loads.load_dim_religion(self.get("geo_country"), self.get("dim_country")))

    def _build_dim_language(self) -> None:
        self._load(schemas.DIM_LANGUAGE,
                   loads.load_dim_language(self.get("geo_country"), self.get("dim_country")))

    def _build_dim_organization(self) -> None:
        self._load(schemas.DIM_ORGANIZATION, loads.load_dim_organization(
            self.get("geo_organization"), self.get("geo_country"), self.get("dim_country")))

    def _build_dim_sea(self) -> None:
        self._load(schemas.DIM_SEA, loads.load_dim_sea(
            self.get("geo_sea"), self.get("geo_country"), self.get("dim_country")))

    def _build_dim_airport(self) -> None:
        self._load(schemas.DIM_AIRPORT, loads.load_dim_airport(
            self.get("geo_airport"), self.get("geo_country"), self.get("dim_country")))

    def _build_dim_city(self) -> None:
        self._load(schemas.DIM_CITY, loads.load_dim_city(self.get(ELEMENTS_TABLE), self.get("dim_country")))

    def _build_ft_weather_metrics(self) -> None:
        self._load(schemas.FT_WEATHER_METRICS, loads.load_ft_weather_metrics(
            self.get(RECORDS_TABLE), self.get("dim_country")))

    def _build_ft_country_metrics(self) -> None:
        self._load(schemas.FT_COUNTRY_METRICS, loads.load_ft_country_metrics(
            self.get("stg_happiness"), self.get("geo_country"), self.get("dim_country")))

    def _build_mv_region_metrics(self) -> None:
        from .reports import region_metrics
        self._store(REGION_METRICS, region_metrics(self.get("ft_country_metrics"),
                                                   self.get("dim_country")))

    # -- publishing --------------------------------------------------------
    def publish(self, names: list[str], replace_all: bool = False,
                last_country_id: int | None = None) -> dict:
        for name in names:
            self.get(name)
        tables = {n: self.paths[n] for n in self.paths}
        fingerprint = feeds_fingerprint(self.spark, self.feeds_dir, self.state)
        return self.warehouse.publish(self.run_id, tables, fingerprint, replace_all=replace_all,
                                      last_country_id=last_country_id)


def stage_world_bank(pages: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """JSON staging rows: generated id, source file name, element text, load time. Pages are
    put in order before their elements are written as text, which is most of the work."""
    from ..operators.keys import in_ranges, number_ranges
    elements = indicators.stage_elements(in_ranges(pages, ["page_id"]))
    keyed = number_ranges(elements.select("page_id", "element_pos", "source", "json_data"),
                          "id", ["page_id", "element_pos"])
    return keyed.select("id", "source", "json_data",
                        F.lit(load_time).cast("timestamp").alias("load_date"))


def stage_mondial(pruned: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """XML staging rows: generated id, source file name, pruned document, load time."""
    from ..operators.keys import with_surrogate_keys
    keyed = with_surrogate_keys(pruned.select("fonte", "doc_id", "dados_xml"), "id",
                                ["fonte", "doc_id"])
    return keyed.select("id", "fonte", "dados_xml",
                        F.lit(load_time).cast("timestamp").alias("dt_carga"))


def table_violations(spec: schemas.TableSpec, df: DataFrame,
                     dim_country: DataFrame | None) -> DataFrame:
    """Key, foreign-key, required-column, width and precision violations."""
    parts = []
    if spec.key:
        parts.append(checks.check_primary_key(df, spec.name, spec.key))
    if spec.references_country and dim_country is not None:
        parts.append(checks.check_foreign_key(df, dim_country, spec.name, "id_country"))
    if spec.required:
        parts.append(checks.check_not_null(df, spec.name, spec.required))
    if spec.widths:
        parts.append(checks.check_widths(df, spec.name, spec.widths))
    if spec.decimals:
        parts.append(checks.check_precision(df, spec.name, spec.decimals))
    return checks.union_all(parts) if parts else checks.empty_violations(df.sparkSession)


STAR_LOAD_ORDER = ["dim_country", "dim_language", "dim_religion", "dim_organization",
                   "dim_airport", "dim_sea", "ft_country_metrics", "ft_weather_metrics"]
ALL_TABLES = [s.name for s in schemas.WAREHOUSE_TABLES]


def publish_checked(build: Build, last_country_id: int | None = None) -> None:
    """Build every table of the warehouse in the run folder, check the star and publish
    all together; on any failure nothing is published and the previous warehouse
    stays current."""
    build.check_each_load = False
    for name in ["stg_happiness", "stg_world_bank", "stg_mondial_xml", *STAR_LOAD_ORDER]:
        build.get(name)
    # One table at a time: the driver's memory for a plan grows with the tables in it.
    for name in STAR_LOAD_ORDER:
        build._fail_if_any(table_violations(schemas.SPECS[name], build.get(name), build.get("dim_country")),
                           "star validation")
    build.publish(ALL_TABLES + [ELEMENTS_TABLE, REGION_METRICS, LANDED_FILES], replace_all=True,
                  last_country_id=last_country_id)


def build_warehouse(spark: SparkSession, feeds_dir: str,
                    load_time: _dt.datetime | None = None,
                    warehouse: Warehouse | None = None,
                    state: landed.FeedState = landed.CURRENT) -> Warehouse:
    """Stage all feeds, load and validate the star, refresh the region
    aggregate and publish everything together."""
    wh = warehouse or Warehouse.for_feeds(spark, feeds_dir)
    publish_checked(Build(wh, feeds_dir, load_time, state=state))
    return wh


def star_violations(star: dict[str, DataFrame]) -> DataFrame:
    """All violations over the eight star tables."""
    dim = star["dim_country"]
    return checks.union_all([table_violations(schemas.SPECS[n], star[n], dim)
                             for n in STAR_LOAD_ORDER])


def current_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The published warehouse of a landing folder, built first when it is
    missing or older than the landed files."""
    wh = Warehouse.for_feeds(spark, feeds_dir)
    manifest = wh.manifest()
    needed = ALL_TABLES + [REGION_METRICS, "geo_parsed", "pages_parsed", RECORDS_TABLE, ELEMENTS_TABLE] \
        + ENTITY_TABLES
    current = feeds_fingerprint(spark, feeds_dir)
    if manifest is None or any(manifest.get("fingerprints", {}).get(n) != current
                               for n in needed):
        build_warehouse(spark, feeds_dir, warehouse=wh)
    elif not spark.catalog.databaseExists(wh.database):
        wh.register_catalog(manifest)
    return wh


def earlier_warehouse(spark: SparkSession, feeds_dir: str, as_of: str) -> Warehouse:
    """The warehouse as built from the earlier state that a landing folder keeps of its
    feeds, separate from the current one; built first when it is missing."""
    wh, state = Warehouse.for_feeds(spark, feeds_dir, "earlier"), landed.earlier_state(as_of)
    manifest = wh.manifest()
    current = feeds_fingerprint(spark, feeds_dir, state)
    if manifest is None or manifest["fingerprints"].get(LANDED_FILES) != current:
        build_warehouse(spark, feeds_dir, warehouse=wh, state=state)
    return wh
