"""The star-schema warehouse as Parquet tables under one root folder.

Layout::

    <root>/dim_datetime/        hour rows, plus first_source_month (who inserted it)
    <root>/dim_location/        zone rows, replaced as a whole on reload
    <root>/dim_rate_code/       seeded codes, insert-if-absent
    <root>/dim_payment_type/    seeded codes, insert-if-absent
    <root>/fact_trips/source_month=YYYY-MM/   facts, one partition per source month
    <root>/_completed_loads/    one row per finished month load

A month load validates everything before it writes a fact, replaces only
that month's fact partition, and records completion last, so an interrupted
load is simply run again: new hours are inserted only when absent, the fact
partition is overwritten, and finished months are skipped on resume.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import integrity
from meterline.operators.keys import assign_dense_ids
from meterline.operators.star import (
    dim_location,
    dim_payment_type,
    dim_rate_code,
    fact_columns,
    first_months,
    hour_rows,
    insert_if_absent,
    trip_hours,
)
from meterline.schemas import (
    DIM_DATETIME_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_PAYMENT_TYPE_SCHEMA,
    DIM_RATE_CODE_SCHEMA,
    FACT_TRIPS_SCHEMA,
    PRIMARY_KEYS,
)
from meterline.plans.cleaning import exact_clean_trips
from meterline.sources import parquet
from meterline.sources.constant import constant_frame
from meterline.workspace import exists, join_path, stored_once


class WarehouseLoadError(RuntimeError):
    """A load was refused before writing facts.

    ``report`` holds every violation: a list of rows for small reports, or
    the violation DataFrame itself, checkpointed so it outlives the load's
    staging folder, which the caller can show or store in full.
    """

    def __init__(self, message: str, report=None):
        super().__init__(message)
        self.report = report if report is not None else []


_HOURS_STORED = T.StructType(list(DIM_DATETIME_SCHEMA.fields) + [T.StructField("first_source_month", T.StringType())])
_FACTS_STORED = T.StructType(list(FACT_TRIPS_SCHEMA.fields) + [T.StructField("source_month", T.StringType())])
_LOADS = T.StructType(
    [
        T.StructField("source_month", T.StringType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)
_STORED = {
    "dim_datetime": _HOURS_STORED,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_rate_code": DIM_RATE_CODE_SCHEMA,
    "dim_payment_type": DIM_PAYMENT_TYPE_SCHEMA,
    "fact_trips": _FACTS_STORED,
    "_completed_loads": _LOADS,
}
TABLES = ["fact_trips", "dim_datetime", "dim_location", "dim_rate_code", "dim_payment_type"]


class Warehouse:
    """Parquet star schema rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ tables ---
    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def read_stored(self, table: str) -> DataFrame:
        return parquet.read_table(self.spark, self.path(table), _STORED[table])

    def table(self, table: str) -> DataFrame:
        """A warehouse table with its declared columns only."""
        df = self.read_stored(table)
        if table == "dim_datetime":
            return df.select(*DIM_DATETIME_SCHEMA.fieldNames())
        if table == "fact_trips":
            return df.select(*FACT_TRIPS_SCHEMA.fieldNames())
        return df

    def create_if_absent(self) -> None:
        """Create the five tables (and the load log) when they do not exist yet.

        The empty tables are independent small writes, submitted together.
        """

        def create(name: str) -> None:
            empty = constant_frame(self.spark, [], _STORED[name])
            if name == "fact_trips":
                empty.write.mode("overwrite").partitionBy("source_month").parquet(self.path(name))
            else:
                parquet.write_replacing(empty, self.path(name))

        missing = [name for name in _STORED if not exists(self.spark, self.path(name))]
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            list(pool.map(create, missing))

    def register(self, database: str) -> None:
        """Register the five tables in the session catalog as ``<database>.<table>``.

        The tables stay where they are (``LOCATION``); facts keep their
        month partitions, which are recovered from the folders, so SQL such
        as ``SELECT ... FROM star.fact_trips WHERE source_month = '2023-01'``
        prunes to one month.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for table in TABLES:
            schema = _STORED[table]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            partition = " PARTITIONED BY (`source_month`)" if table == "fact_trips" else ""
            location = self.path(table).replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet{partition} LOCATION '{location}'"
            )
        spark.sql(f"ALTER TABLE `{database}`.`fact_trips` RECOVER PARTITIONS")

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of the five tables."""
        parts = [
            self.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------- dimensions ---
    def seed_codes(self) -> None:
        """Insert the rate codes and payment types whose key is absent; existing rows win."""
        for table, rows, key in [
            ("dim_rate_code", dim_rate_code(self.spark), "rate_code_id"),
            ("dim_payment_type", dim_payment_type(self.spark), "payment_type_id"),
        ]:
            new = insert_if_absent(self.read_stored(table), rows, key)
            new = constant_frame(self.spark, [tuple(r) for r in new.collect()], _STORED[table])  # a handful of rows
            if not new.isEmpty():
                parquet.append(new, self.path(table))

    def load_zones(self, zones: DataFrame, cascade: bool = False) -> None:
        """Replace ``dim_location`` with the lookup rows.

        Refused when a value does not fit its column, when a location id is
        null or repeated, or, without ``cascade``, when loaded facts
        reference an id the new rows lack.  With ``cascade`` every fact is
        removed first.
        """
        misfits = integrity.zone_problems(zones).collect()
        if misfits:
            raise WarehouseLoadError("zone lookup holds values the location types cannot store", misfits)
        rows = dim_location(zones)
        violations = integrity.check_primary_keys({"dim_location": (rows, "location_id")}).collect()
        if violations:
            raise WarehouseLoadError("zone lookup has null or repeated ids", violations)
        # Materialised in the checkpoint folder so the overwrite never reads the folder it replaces.
        staged = rows.checkpoint(eager=True)
        if cascade:
            self.truncate_facts()
        else:
            facts = self.read_stored("fact_trips")
            used = facts.select(F.explode(F.array("pickup_location_id", "dropoff_location_id")).alias("location_id"))
            orphans = (
                used.filter(F.col("location_id").isNotNull())
                .distinct()
                .join(staged.select("location_id"), "location_id", "left_anti")
            )
            if not orphans.isEmpty():
                raise WarehouseLoadError("reload would orphan loaded facts", orphans.checkpoint(eager=True))
        parquet.write_replacing(staged, self.path("dim_location"))

    def truncate_facts(self) -> None:
        """Remove every fact row (the cascade of a zone reload)."""
        empty = constant_frame(self.spark, [], _FACTS_STORED)
        # Sessions may replace only the partitions that are written, which here are none.
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source_month").parquet(self.path("fact_trips"))
        parquet.write_replacing(constant_frame(self.spark, [], _LOADS), self.path("_completed_loads"))

    def insert_hours(self, hours: DataFrame, unique: bool = False) -> None:
        """Append hour rows (with ``first_source_month``) whose key is not stored yet."""
        new = insert_if_absent(self.read_stored("dim_datetime"), hours, "datetime_id", unique=unique)
        parquet.append(new.select(*_HOURS_STORED.fieldNames()), self.path("dim_datetime"))

    # ------------------------------------------------------------ facts ---
    def completed_months(self) -> set[str]:
        return {r[0] for r in self.read_stored("_completed_loads").select("source_month").distinct().collect()}

    def load_months(
        self,
        clean: DataFrame,
        zones: DataFrame | None = None,
        staging_root: str | None = None,
        delivered: Iterable[str] = (),
    ) -> list:
        """Load clean trips (all their source months) into the warehouse.

        Steps: create tables, seed codes, load zones (if given), stage the
        fact rows once, check types, insert new hours, check foreign and
        primary keys, number the facts after the largest kept id, replace
        the months' fact partitions, record the months as completed.
        ``delivered`` names months of the delivery that may have no clean
        trips; their earlier facts are removed.  Returns the completed-load rows written.
        """
        spark = self.spark
        self.create_if_absent()
        self.seed_codes()
        if zones is not None:
            self.load_zones(zones)
        staging = join_path(staging_root or join_path(self.root, "_staging"), f"run-{uuid.uuid4().hex[:12]}")
        flag = integrity.problem_flag(integrity.FACT_INTEGER_SOURCES, {})
        try:
            facts = clean.select(*fact_columns(clean), flag.alias("_problems"), "source_month")
            parquet.write_partitioned(facts, staging, ["source_month"])
            staged = parquet.read_table(spark, staging, facts.schema)
            # One pass over the staged facts: a row for each file and pair of hours, which tells the months and their
            # sizes, whether any value fails its type, the hours in use and how many ids each file needs.
            hour_keys = ["pickup_datetime_id", "dropoff_datetime_id"]
            profile = stored_once(
                staged.select("source_month", *hour_keys, "_problems", F.col("_metadata.file_path").alias("_file"))
                .groupBy("source_month", "_file", *hour_keys)
                .agg(F.count("*").alias("fact_rows"), F.max(F.col("_problems").cast("int")).alias("worst")),
                "profile",
            )
            summary = profile.groupBy("source_month").agg(F.sum("fact_rows").alias("fact_rows"), F.max("worst").alias("worst")).collect()
            if any((r["worst"] or 0) > 0 for r in summary):
                problems = integrity.count_problems(clean, "fact_trips", integrity.FACT_INTEGER_SOURCES, {}).collect()
                raise WarehouseLoadError("clean trips hold values the fact types cannot store", problems)
            sizes = {m: 0 for m in delivered} | {r["source_month"]: r["fact_rows"] for r in summary}
            months = sorted(sizes)

            # Hours first inserted by each month: the earliest month using the key.
            start_of_hour = F.to_timestamp_ntz(F.col("datetime_id"), F.lit("yyyyMMddHH")).alias("timestamp_value")
            hours = hour_rows(first_months(profile).select(start_of_hour, "first_source_month"), keep=("first_source_month",))
            self.insert_hours(hours, unique=True)

            facts = staged.drop("_problems")
            dims = {t: self.table(t) for t in ["dim_datetime", "dim_location", "dim_rate_code", "dim_payment_type"]}
            orphans = integrity.check_foreign_keys(facts, dims)
            if not orphans.isEmpty():
                raise WarehouseLoadError("facts reference keys missing from the dimensions", orphans.checkpoint(eager=True))

            kept = self.read_stored("fact_trips").filter(~F.col("source_month").isin(months))
            start = (kept.agg(F.max("trip_id")).collect()[0][0] or 0) + 1
            file_rows = profile.groupBy("source_month", "_file").agg(F.sum("fact_rows").alias("_n"))
            numbered = assign_dense_ids(facts, start=start, order_by=["source_month"], materialized=True, file_rows=file_rows)
            pk_tables = {t: (dims[t], PRIMARY_KEYS[t]) for t in dims}
            pk_tables["fact_trips"] = (numbered.select("trip_id"), "trip_id")
            repeated = integrity.check_primary_keys(pk_tables)
            if not repeated.isEmpty():
                raise WarehouseLoadError("primary keys are null or repeated", repeated.checkpoint(eager=True))

            parquet.write_replacing_partitions(
                numbered.select(*FACT_TRIPS_SCHEMA.fieldNames(), "source_month"),
                self.path("fact_trips"),
                ["source_month"],
            )
            for month in months:
                if not sizes[month]:  # no rows, so the write above left this month as it was
                    parquet.write_replacing(constant_frame(spark, [], FACT_TRIPS_SCHEMA), join_path(self.path("fact_trips"), f"source_month={month}"))
            done = [(m, sizes[m]) for m in months]
            log = constant_frame(spark, done, "source_month string, fact_rows bigint").withColumn(
                "completed_at", F.current_timestamp()
            )
            parquet.append(log.select(*_LOADS.fieldNames()), self.path("_completed_loads"))
            return done
        finally:
            parquet.delete_own_folder(spark, staging)


def load_month_by_month(
    warehouse: Warehouse,
    clean_month: Callable[[str], DataFrame],
    months: Iterable[str],
    zones: DataFrame | None = None,
    resume: bool = True,
) -> None:
    """Clean and load each month in ascending order, skipping completed ones when resuming.

    ``clean_month(month)`` returns that month's clean trips.
    """
    warehouse.create_if_absent()
    if zones is not None:
        warehouse.seed_codes()
        warehouse.load_zones(zones)
    done = warehouse.completed_months() if resume else set()
    for month in sorted(months):
        if month in done:
            continue
        warehouse.load_months(clean_month(month))


# ------------------------------------------------------------- jobs ---
def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole star schema from the tables and return ``fact_trips``."""
    from meterline.plans.inputs import zone_lookup
    from meterline.workspace import new_work_dir

    work = new_work_dir(spark, "warehouse")
    wh = Warehouse(spark, join_path(work, "star"))
    wh.load_months(exact_clean_trips(spark, tables_dir), zone_lookup(spark, tables_dir))
    return wh.table("fact_trips")


def load_zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ``dim_location`` of a new warehouse with the lookup rows and return it."""
    from meterline.plans.inputs import zone_lookup
    from meterline.workspace import new_work_dir

    wh = Warehouse(spark, join_path(new_work_dir(spark, "warehouse"), "star"))
    wh.create_if_absent()
    wh.load_zones(zone_lookup(spark, tables_dir))
    return wh.table("dim_location")


def reload_zones_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a full load, reload zones with cascade; return every table's row count."""
    from meterline.plans.inputs import zone_lookup
    from meterline.workspace import new_work_dir

    work = new_work_dir(spark, "warehouse")
    wh = Warehouse(spark, join_path(work, "star"))
    zones = zone_lookup(spark, tables_dir)
    wh.load_months(exact_clean_trips(spark, tables_dir), zones)
    wh.load_zones(zones, cascade=True)
    return wh.row_counts()


def insert_new_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert each month's hours in ascending month order, never changing stored rows."""
    from meterline.workspace import new_work_dir

    work = new_work_dir(spark, "warehouse")
    clean = exact_clean_trips(spark, tables_dir)
    wh = Warehouse(spark, join_path(work, "star"))
    wh.create_if_absent()
    months = sorted(r[0] for r in clean.select("source_month").distinct().collect())
    for month in months:
        of_month = clean.filter(F.col("source_month") == month)
        wh.insert_hours(hour_rows(trip_hours(of_month)).withColumn("first_source_month", F.lit(month)))
    return wh.table("dim_datetime")


def restart_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first month, leave the second with its hours inserted but no facts, resume; report per month.

    ``fact_rows`` counts each month's stored facts and ``hour_rows`` the
    hour rows that month inserted first; both equal an uninterrupted run.
    """
    from meterline.plans.cleaning import read_clean_trips, run_cleaning
    from meterline.plans.inputs import raw_trips, zone_lookup
    from meterline.workspace import new_work_dir

    work = new_work_dir(spark, "warehouse")
    raw = raw_trips(spark, tables_dir)
    clean_dir = join_path(work, "clean")
    months = sorted(r[0] for r in raw.select("source_month").distinct().collect() if r[0] is not None)

    def clean_month(month: str) -> DataFrame:
        run_cleaning(spark, raw.filter(F.col("source_month") == month), clean_dir, exact=True)
        return read_clean_trips(spark, clean_dir).filter(F.col("source_month") == month)

    wh = Warehouse(spark, join_path(work, "star"))
    zones = zone_lookup(spark, tables_dir)
    load_month_by_month(wh, clean_month, months[:1], zones)
    for month in months[1:2]:
        wh.insert_hours(hour_rows(trip_hours(clean_month(month))).withColumn("first_source_month", F.lit(month)))
    load_month_by_month(wh, clean_month, months, zones, resume=True)
    facts = wh.read_stored("fact_trips").groupBy("source_month").agg(F.count("*").alias("fact_rows"))
    hours = (
        wh.read_stored("dim_datetime")
        .groupBy(F.col("first_source_month").alias("source_month"))
        .agg(F.count("*").alias("hour_rows"))
    )
    all_months = constant_frame(spark, [(m,) for m in months], "source_month string")
    return (
        all_months.join(facts, "source_month", "left")
        .join(hours, "source_month", "left")
        .select(
            "source_month",
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce("hour_rows", F.lit(0)).cast("long").alias("hour_rows"),
        )
    )


def _star_in_memory(spark: SparkSession, tables_dir: str):
    from meterline.operators.star import dim_datetime, fact_trips
    from meterline.plans.inputs import zone_lookup

    clean = exact_clean_trips(spark, tables_dir)
    zones = zone_lookup(spark, tables_dir)
    return clean, zones, fact_trips(clean, keep=("source_month",)), {
        "dim_datetime": dim_datetime(clean),
        "dim_location": dim_location(zones),
        "dim_rate_code": dim_rate_code(spark),
        "dim_payment_type": dim_payment_type(spark),
    }


def build_dim_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour dimension of the clean trips: every hour in which a trip starts or ends."""
    from meterline.operators.star import dim_datetime

    return dim_datetime(exact_clean_trips(spark, tables_dir))


def build_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per clean trip: hour keys, integer codes and the eleven measures."""
    from meterline.operators.star import fact_trips

    return fact_trips(exact_clean_trips(spark, tables_dir))


def assign_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows numbered 1..n, month after month in ascending order."""
    from meterline.operators.star import fact_trips

    facts = fact_trips(exact_clean_trips(spark, tables_dir), keep=("source_month",))
    numbered = assign_dense_ids(facts, start=1, order_by=["source_month"])
    return numbered.select(*FACT_TRIPS_SCHEMA.fieldNames())


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys in the rows a load would write."""
    _, _, facts, dims = _star_in_memory(spark, tables_dir)
    numbered = assign_dense_ids(facts.select("source_month"), start=1, order_by=["source_month"])
    tables = {t: (dims[t], PRIMARY_KEYS[t]) for t in dims}
    tables["fact_trips"] = (numbered, "trip_id")
    return integrity.check_primary_keys(tables)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact references that no dimension row matches."""
    _, _, facts, dims = _star_in_memory(spark, tables_dir)
    return integrity.check_foreign_keys(facts, dims)


def conform_fact_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the declared integer and text types of the warehouse cannot hold."""
    from meterline.functions.time import hour_key
    from meterline.plans.inputs import zone_lookup

    clean = exact_clean_trips(spark, tables_dir)
    keyed = clean.withColumn("pickup_datetime_id", hour_key("tpep_pickup_datetime")).withColumn(
        "dropoff_datetime_id", hour_key("tpep_dropoff_datetime")
    )
    return integrity.conform_fact_types(keyed, zone_lookup(spark, tables_dir))
