"""Jobs comparing one drop with the stored dimensions, and the slowly-changing merges.

The stored dimensions use snake_case names (hospital_info, geographic_info,
occupational_info); merges read them under the warehouse names of their spec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import changed_columns as diff_columns
from starforge.functions import parse_digits
from starforge.operators.clean import keep_first
from starforge.operators.keys import continue_keys as number_above, max_key as largest_key
from starforge.operators.scd import (
    classify,
    current_snapshot,
    initial_insert,
    integrity_violations,
    rename_stored,
    scd0_load,
    scd1_merge,
    scd2_backfill,
    scd2_merge,
)
from starforge.plans import batches
from starforge.plans import sql_parts as _sql
from starforge.plans.model import DATES, GEOGRAPHY, HOSPITAL, OCCUPATION, DimensionSpec
from starforge.plans.warehouse_load import load_dimensions as merge_drop_dimensions
from starforge.plans.warehouse_load import year_end
from starforge.session import new_run_folder
from starforge.sources.feeds import read_cost_lines, read_table, read_wage_lines
from starforge.sources.warehouse import Warehouse

STORED_TABLES = {HOSPITAL.name: "hospital_info", GEOGRAPHY.name: "geographic_info",
                 OCCUPATION.name: "occupational_info"}
SPECS = {HOSPITAL.name: HOSPITAL, GEOGRAPHY.name: GEOGRAPHY, OCCUPATION.name: OCCUPATION}
PLACE_KEYS = ["State_Code", "County", "City"]


def stored_dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    """A stored dimension under its warehouse column names."""
    return rename_stored(read_table(spark, data_dir, STORED_TABLES[spec.name]), spec)


def _clean_cost(spark, data_dir, year):
    return batches.clean_cost_lines(read_cost_lines(spark, data_dir, year))


def _batch(spark: SparkSession, data_dir: str, spec: DimensionSpec, year: int) -> DataFrame:
    if spec is HOSPITAL:
        return batches.dim_hospital_rows(_clean_cost(spark, data_dir, year))
    if spec is GEOGRAPHY:
        return batches.dim_geography_rows(_clean_cost(spark, data_dir, year))
    if spec is OCCUPATION:
        return batches.occupation_batch(batches.wage_lines_without_fill(read_wage_lines(spark, data_dir, year)))
    raise ValueError(spec.name)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, purpose))


# ---- key comparisons ---------------------------------------------------------------------


def new_keys_anti_join(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Batch places whose key has no stored version at all."""
    batch = _batch(spark, data_dir, GEOGRAPHY, year)
    stored = stored_dimension(spark, data_dir, GEOGRAPHY).select(*PLACE_KEYS)
    return batch.join(stored, PLACE_KEYS, "left_anti").select(*PLACE_KEYS, "first_record_no")


def matched_keys_semi_join(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Batch places whose key has stored versions, with the number of versions."""
    batch = _batch(spark, data_dir, GEOGRAPHY, year)
    versions = stored_dimension(spark, data_dir, GEOGRAPHY).groupBy(*PLACE_KEYS).agg(
        F.count(F.lit(1)).alias("versions"))
    return batch.join(versions, PLACE_KEYS).select(*PLACE_KEYS, "first_record_no", "versions")


def lookup_first_stored_version(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Each matched batch place beside the oldest stored version of its key."""
    batch = _batch(spark, data_dir, GEOGRAPHY, year)
    first = stored_dimension(spark, data_dir, GEOGRAPHY).groupBy(*PLACE_KEYS).agg(
        F.min_by(F.struct("GeographicID", "RuralVsUrban"), "GeographicID").alias("f"))
    joined = batch.join(first, PLACE_KEYS)
    return joined.select(
        *PLACE_KEYS, F.col("f.GeographicID").alias("geographic_id"),
        F.col("f.RuralVsUrban").alias("stored_rural_vs_urban"),
        F.col("RuralVsUrban").alias("batch_rural_vs_urban"),
        (~F.col("f.RuralVsUrban").eqNullSafe(F.col("RuralVsUrban"))).alias("differs"))


def lookup_current_hospital(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Financial staging rows on current stored hospitals of the same name (fans out)."""
    staging = batches.stage_financial_rows(_clean_cost(spark, data_dir, year))
    current = read_table(spark, data_dir, "hospital_info").where(F.col("is_current") == F.lit(True))
    return staging.join(current, staging.HospitalName == current.hospital_name).select(
        "record_no", "hospital_id")


def lookup_occupation_versions(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Wage staging rows on every stored version of their occupation key."""
    staging = batches.stage_demographic_rows(batches.wage_lines_without_fill(read_wage_lines(spark, data_dir, year)))
    stored = read_table(spark, data_dir, "occupational_info")
    cond = [staging.NAICS == stored.naics, staging.OccupationTitle == stored.occupation_title,
            staging.AreaName == stored.area_name, staging.AreaCode == stored.area_code]
    return staging.join(stored, cond).select("record_no", "demographic_id")


def lookup_geography_by_state(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Cost staging rows on every stored place of their state.

    The place dimension is bounded by the universe of places, so it is broadcast (after a
    size check) and the hot state's rows are never gathered into one task.
    """
    staging = batches.stage_health_care_cost_rows(_clean_cost(spark, data_dir, year))
    places = read_table(spark, data_dir, "geographic_info").select("geographic_id", "state_code")
    return staging.join(places, staging.StateCode == places.state_code).select("record_no", "geographic_id")


def continue_keys(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Keys for hospitals new to the stored dimension, above every key already used."""
    batch = _batch(spark, data_dir, HOSPITAL, year)
    stored = read_table(spark, data_dir, "hospital_info")
    fresh = batch.join(stored.select(F.col("provider_ccn").alias("Provider_CCN")), "Provider_CCN", "left_anti")
    return number_above(fresh, stored, "hospital_id", ["first_record_no", "Provider_CCN"],
                        "hospital_id").select("Provider_CCN", "hospital_id")


def max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest surrogate key (0 if empty) and row count of each stored dimension."""
    out = None
    for table in ("hospital_info", "geographic_info", "occupational_info"):
        df = read_table(spark, data_dir, table)
        row = largest_key(df, df.columns[0]).select(F.lit(table).alias("table"), "max_id", "rows")
        out = row if out is None else out.unionByName(row)
    return out


def changed_columns(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Per batch hospital with a current version, the tracked columns that differ."""
    batch = _batch(spark, data_dir, HOSPITAL, year)
    current = current_snapshot(stored_dimension(spark, data_dir, HOSPITAL), HOSPITAL).select(
        "Provider_CCN", F.col("Hospital_Name").alias("_stored_name"))
    return batch.join(current, "Provider_CCN").select(
        "Provider_CCN",
        diff_columns([("Hospital_Name", F.col("Hospital_Name"), F.col("_stored_name"))]).alias("changed_columns"))


def current_dimension_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version per provider of the stored hospital dimension."""
    snap = current_snapshot(stored_dimension(spark, data_dir, HOSPITAL), HOSPITAL)
    return snap.select(F.col("Provider_CCN").alias("provider_ccn"), F.col("HospitalID").alias("hospital_id"),
                       F.col("Hospital_Name").alias("hospital_name"),
                       F.col("EffectiveDate").alias("effective_date"), "current_rows")


def dimension_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dimension rows breaking the type 2 invariants, with the violation."""
    out = None
    for name, spec in SPECS.items():
        rows = integrity_violations(stored_dimension(spark, data_dir, spec), spec).select(
            F.lit(STORED_TABLES[name]).alias("table"), "id", "violation")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---- merges --------------------------------------------------------------------------------


def initial_dimension_insert(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One drop's hospitals appended to an empty hospital dimension with fresh keys."""
    wh = _warehouse(spark, "initial-insert")
    wh.ensure_tables([HOSPITAL.name])
    rows = initial_insert(_batch(spark, data_dir, HOSPITAL, year), wh.table(HOSPITAL.name), HOSPITAL,
                          year_end(year))
    wh.append(HOSPITAL.name, rows)
    return wh.table(HOSPITAL.name)


def scd0_dimension(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """A type 0 load of one drop's places into the stored and into an empty dimension."""
    batch = _batch(spark, data_dir, GEOGRAPHY, year)
    wh = _warehouse(spark, "scd0")
    wh.ensure_tables([GEOGRAPHY.name])
    stored = scd0_load(stored_dimension(spark, data_dir, GEOGRAPHY), batch, GEOGRAPHY, year_end(year))
    empty = scd0_load(wh.table(GEOGRAPHY.name), batch, GEOGRAPHY, year_end(year))
    return stored.select(F.lit("stored").alias("target"), *GEOGRAPHY.columns).unionByName(
        empty.select(F.lit("empty").alias("target"), *GEOGRAPHY.columns))


def scd1_date_dimension(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)) -> DataFrame:
    """The date dimension carried through the drops of ``years`` by type 1."""
    wh = _warehouse(spark, "scd1-dates")
    wh.ensure_tables([DATES.name])
    for year in years:
        dates = batches.distinct_dates(_clean_cost(spark, data_dir, year))
        merged, _ = scd1_merge(wh.table(DATES.name), dates, DATES)
        wh.replace(DATES.name, merged)
    return wh.table(DATES.name)


def _scd2(spark: SparkSession, data_dir: str, spec: DimensionSpec, year: int) -> DataFrame:
    wh = _warehouse(spark, f"scd2-{spec.name}")
    merged, _ = scd2_merge(stored_dimension(spark, data_dir, spec), _batch(spark, data_dir, spec, year),
                           spec, year_end(year))
    wh.replace(spec.name, merged)
    return wh.table(spec.name)


def scd2_hospital(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One drop's hospitals merged into hospital_info by type 2 (tracking the name)."""
    return _scd2(spark, data_dir, HOSPITAL, year)


def scd2_geography(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One drop's places merged into geographic_info by type 2 (tracking rural/urban)."""
    return _scd2(spark, data_dir, GEOGRAPHY, year)


def scd2_occupation(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One drop's occupations merged into occupational_info by type 2 (tracking the group)."""
    return _scd2(spark, data_dir, OCCUPATION, year)


def scd_change_report(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Every batch key of the three versioned dimensions as new, matched or updated."""
    reports = None
    for name, spec in SPECS.items():
        report = classify(stored_dimension(spark, data_dir, spec), _batch(spark, data_dir, spec, year), spec)
        rows = report.select(F.lit(name).alias("dimension"), "first_record_no", "change_type", "changed_columns")
        reports = rows if reports is None else reports.unionByName(rows)
    path = f"{new_run_folder(spark, 'change-report')}/report"
    reports.write.parquet(path)
    return spark.read.parquet(path)


def scd2_hospital_history(spark: SparkSession, data_dir: str,
                          years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)) -> Warehouse:
    """hospital_info carried through ``years`` by type 2; each result written before the next."""
    wh = _warehouse(spark, "hospital-history")
    wh.replace(HOSPITAL.name, stored_dimension(spark, data_dir, HOSPITAL))
    for year in years:
        merged, _ = scd2_merge(wh.table(HOSPITAL.name), _batch(spark, data_dir, HOSPITAL, year),
                               HOSPITAL, year_end(year))
        wh.replace(HOSPITAL.name, merged)
    return wh


def scd2_hospital_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full hospital version history after all five drops."""
    return scd2_hospital_history(spark, data_dir).table(HOSPITAL.name)


def late_drop_backfill(spark: SparkSession, data_dir: str, late: int = 2021,
                       on_time: tuple[int, ...] = (2019, 2020, 2022, 2023)) -> DataFrame:
    """Hospital versions after the drops ``on_time`` were merged and the drop ``late`` came last.

    Only hospitals of the late drop get their history rewritten, from what each drop called
    them, so the result is the one that all drops give in year order."""
    wh = _warehouse(spark, "late-drop")
    wh.ensure_tables([HOSPITAL.name])
    for year in on_time:
        batch = wh.kept("HospitalBatch", _batch(spark, data_dir, HOSPITAL, year))
        merged, _ = scd2_merge(wh.table(HOSPITAL.name), batch, HOSPITAL, year_end(year))
        wh.replace(HOSPITAL.name, merged)
    drops = read_cost_lines(spark, data_dir).where(F.col("file_year").isin(late, *on_time))
    named = keep_first(
        batches.clean_cost_lines(drops, per_year=True).select(
            "record_no", F.make_date("file_year", F.lit(12), F.lit(31)).alias("EffectiveDate"),
            parse_digits(F.col("provider_ccn"), "provider_ccn").alias("Provider_CCN"),
            F.col("hospital_name").alias("Hospital_Name")),
        ["Provider_CCN", "EffectiveDate"], "record_no", ["Hospital_Name"])
    concerned = _batch(spark, data_dir, HOSPITAL, late).select("Provider_CCN")
    wh.replace(HOSPITAL.name, scd2_backfill(wh.table(HOSPITAL.name), named.join(concerned, "Provider_CCN", "left_semi"), HOSPITAL))
    return wh.table(HOSPITAL.name).select("Provider_CCN", "EffectiveDate", "Hospital_Name", "ExpirationDate", "IsCurrent")


def load_dimensions(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One drop's four dimensions merged into the stored ones (dates into an empty one);
    per dimension the new keys, changed keys and rows after the merge."""
    wh = _warehouse(spark, "load-dimensions")
    for name, spec in SPECS.items():
        wh.replace(name, stored_dimension(spark, data_dir, spec))
    model = batches.transform_batch(read_cost_lines(spark, data_dir, year), read_wage_lines(spark, data_dir, year))
    try:
        reports = merge_drop_dimensions(wh, model, year_end(year))
        out = []
        for name in (HOSPITAL.name, GEOGRAPHY.name, OCCUPATION.name, DATES.name):
            counts = reports[name].agg(
                F.count_if(F.col("change_type") == "new").alias("new_keys"),
                F.count_if(F.col("change_type") == "updated").alias("changed_keys")).first()
            out.append((name, counts["new_keys"], counts["changed_keys"] if name != DATES.name else 0,
                        wh.rows(name)))
    finally:
        model.release()
    return spark.createDataFrame(out, "dimension string, new_keys bigint, changed_keys bigint, rows bigint")



def dimension_coverage_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and drop: cleaned lines, and how many find a current stored version of
    their hospital, place or occupation key (coverage of the stored dimensions).

    Each drop is cleaned on its own. Keys are reduced to distinct current keys first, so
    each check is one join against a deduplicated key list.
    """
    cost = batches.clean_cost_lines(read_cost_lines(spark, data_dir), per_year=True).withColumn(
        "Provider_CCN", parse_digits(F.col("provider_ccn"), "provider_ccn"))
    hospitals = stored_dimension(spark, data_dir, HOSPITAL).where(F.col("IsCurrent") == F.lit(True)).select(
        "Provider_CCN").distinct().withColumn("_h", F.lit(True))
    places = stored_dimension(spark, data_dir, GEOGRAPHY).where(F.col("IsCurrent") == F.lit(True)).select(
        F.col("State_Code").alias("state_code"), F.col("County").alias("county"),
        F.col("City").alias("city")).distinct().withColumn("_g", F.lit(True))
    cost_cov = cost.join(hospitals, "Provider_CCN", "left").join(places, ["state_code", "county", "city"], "left")
    cost_out = cost_cov.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_h").alias("with_hospital"), F.count("_g").alias("with_place"),
        F.lit(None).cast("long").alias("with_occupation"),
    ).withColumn("feed", F.lit("cost"))
    wage = batches.with_occupation_key(batches.wage_lines_without_fill(read_wage_lines(spark, data_dir)))
    occ_keys = ["NAICS", "OccupationTitle", "AreaName", "AreaCode"]
    occupations = stored_dimension(spark, data_dir, OCCUPATION).where(F.col("IsCurrent") == F.lit(True)).select(
        *occ_keys).distinct().withColumn("_o", F.lit(True))
    wage_out = wage.join(occupations, occ_keys, "left").groupBy("file_year").agg(
        F.count(F.lit(1)).alias("lines"), F.lit(None).cast("long").alias("with_hospital"),
        F.lit(None).cast("long").alias("with_place"), F.count("_o").alias("with_occupation"),
    ).withColumn("feed", F.lit("wage"))
    return cost_out.unionByName(wage_out).select(
        "feed", F.col("file_year").cast("int"), "lines", "with_hospital", "with_place", "with_occupation")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

_PLACES_2019 = f"""{_sql.cost_clean_ctes('file_year = 2019')},
batch AS (SELECT state_code AS State_Code, county AS County, city AS City,
                 arg_min(rural_versus_urban, record_no) AS RuralVsUrban, min(record_no) AS first_record_no
          FROM cost_clean GROUP BY 1, 2, 3)"""

_HOSPITALS_2019 = f"""{_sql.cost_clean_ctes('file_year = 2019')},
batch AS (SELECT CAST(provider_ccn AS INTEGER) AS Provider_CCN, arg_min(hospital_name, record_no) AS Hospital_Name,
                 min(record_no) AS first_record_no FROM cost_clean GROUP BY 1)"""

NEW_KEYS_ANTI_JOIN_SQL = f"""
WITH {_PLACES_2019}
SELECT State_Code, County, City, first_record_no FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM geographic_info g
                  WHERE g.state_code = b.State_Code AND g.county = b.County AND g.city = b.City)"""

MATCHED_KEYS_SEMI_JOIN_SQL = f"""
WITH {_PLACES_2019}
SELECT b.State_Code, b.County, b.City, b.first_record_no, count(*) AS versions
FROM batch b JOIN geographic_info g ON g.state_code = b.State_Code AND g.county = b.County AND g.city = b.City
GROUP BY 1, 2, 3, 4"""

LOOKUP_FIRST_STORED_VERSION_SQL = f"""
WITH {_PLACES_2019},
firsts AS (SELECT state_code, county, city, min(geographic_id) AS geographic_id,
                  arg_min(rural_vs_urban, geographic_id) AS stored_rural_vs_urban
           FROM geographic_info GROUP BY 1, 2, 3)
SELECT b.State_Code, b.County, b.City, f.geographic_id, f.stored_rural_vs_urban,
       b.RuralVsUrban AS batch_rural_vs_urban, f.stored_rural_vs_urban IS DISTINCT FROM b.RuralVsUrban AS differs
FROM batch b JOIN firsts f ON f.state_code = b.State_Code AND f.county = b.County AND f.city = b.City"""

LOOKUP_CURRENT_HOSPITAL_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2019')}
SELECT c.record_no, h.hospital_id FROM cost_clean c JOIN hospital_info h
  ON h.is_current AND h.hospital_name = c.hospital_name"""

LOOKUP_OCCUPATION_VERSIONS_SQL = f"""
WITH {_sql.wage_clean_ctes('file_year = 2019')}
SELECT w.record_no, o.demographic_id FROM wage_clean w JOIN occupational_info o
  ON o.naics = CAST(w.naics AS INTEGER) AND o.occupation_title = w.occ_title
 AND o.area_name = w.area_title AND o.area_code = w.prim_state"""

LOOKUP_GEOGRAPHY_BY_STATE_SQL = f"""
WITH {_sql.cost_clean_ctes('file_year = 2019')}
SELECT c.record_no, g.geographic_id FROM cost_clean c JOIN geographic_info g ON g.state_code = c.state_code"""

CONTINUE_KEYS_SQL = f"""
WITH {_HOSPITALS_2019},
fresh AS (SELECT * FROM batch b WHERE NOT EXISTS (
            SELECT 1 FROM hospital_info h WHERE h.provider_ccn = b.Provider_CCN))
SELECT Provider_CCN, (SELECT coalesce(max(hospital_id), 0) FROM hospital_info)
       + row_number() OVER (ORDER BY first_record_no) AS hospital_id FROM fresh"""

MAX_KEY_SQL = """
SELECT 'hospital_info' AS "table", coalesce(max(hospital_id), 0) AS max_id, count(*) AS rows FROM hospital_info
UNION ALL SELECT 'geographic_info', coalesce(max(geographic_id), 0), count(*) FROM geographic_info
UNION ALL SELECT 'occupational_info', coalesce(max(demographic_id), 0), count(*) FROM occupational_info"""

CURRENT_DIMENSION_SNAPSHOT_SQL = """
SELECT provider_ccn, max(hospital_id) AS hospital_id, arg_max(hospital_name, hospital_id) AS hospital_name,
       arg_max(effective_date, hospital_id) AS effective_date, count(*) AS current_rows
FROM hospital_info WHERE is_current AND provider_ccn IS NOT NULL GROUP BY provider_ccn"""

CHANGED_COLUMNS_SQL = f"""
WITH {_HOSPITALS_2019},
cur AS (SELECT provider_ccn, arg_max(hospital_name, hospital_id) AS name FROM hospital_info
        WHERE is_current AND provider_ccn IS NOT NULL GROUP BY provider_ccn)
SELECT b.Provider_CCN, CASE WHEN b.Hospital_Name IS DISTINCT FROM c.name THEN ['Hospital_Name']
                            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM batch b JOIN cur c ON c.provider_ccn = b.Provider_CCN"""

DIMENSION_INTEGRITY_VIOLATIONS_SQL = """
WITH dims AS (
  SELECT 'hospital_info' AS t, hospital_id AS id, CAST(provider_ccn AS VARCHAR) AS k1, '' AS k2, '' AS k3, '' AS k4,
         effective_date AS s, expiration_date AS e, is_current AS c FROM hospital_info WHERE provider_ccn IS NOT NULL
  UNION ALL
  SELECT 'geographic_info', geographic_id, state_code, county, city, '', effective_date, expiration_date, is_current
  FROM geographic_info WHERE state_code IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL
  UNION ALL
  SELECT 'occupational_info', demographic_id, CAST(naics AS VARCHAR), occupation_title, area_name, area_code,
         effective_date, expiration_date, is_current FROM occupational_info
  WHERE naics IS NOT NULL AND occupation_title IS NOT NULL AND area_name IS NOT NULL AND area_code IS NOT NULL),
raw AS (
  SELECT 'hospital_info' AS t, hospital_id AS id, effective_date AS s, expiration_date AS e, is_current AS c FROM hospital_info
  UNION ALL SELECT 'geographic_info', geographic_id, effective_date, expiration_date, is_current FROM geographic_info
  UNION ALL SELECT 'occupational_info', demographic_id, effective_date, expiration_date, is_current FROM occupational_info)
SELECT a.t AS "table", a.id, 'multiple_current' AS violation FROM dims a
WHERE a.c AND EXISTS (SELECT 1 FROM dims b WHERE b.t = a.t AND b.k1 = a.k1 AND b.k2 = a.k2 AND b.k3 = a.k3
                      AND b.k4 = a.k4 AND b.c AND b.id <> a.id)
UNION ALL
SELECT a.t, a.id, 'overlap' FROM dims a
WHERE a.e > a.s AND EXISTS (SELECT 1 FROM dims b WHERE b.t = a.t AND b.k1 = a.k1 AND b.k2 = a.k2 AND b.k3 = a.k3
                      AND b.k4 = a.k4 AND b.id <> a.id AND b.e > b.s AND b.s < a.e AND a.s < b.e)
UNION ALL
SELECT t, id, 'bad_range' FROM raw WHERE e <= s
UNION ALL
SELECT t, id, 'flag' FROM raw WHERE (c AND e <> DATE '9999-12-31') OR (NOT c AND e = DATE '9999-12-31')"""

DIMENSION_COVERAGE_BY_DROP_SQL = f"""
WITH {_sql.cost_clean_ctes('true', per_year=True)}, {_sql.wage_clean_ctes('true')},
h AS (SELECT DISTINCT provider_ccn AS ccn FROM hospital_info WHERE is_current),
g AS (SELECT DISTINCT state_code AS s, county AS c, city AS t FROM geographic_info WHERE is_current),
o AS (SELECT DISTINCT naics, occupation_title, area_name, area_code FROM occupational_info WHERE is_current)
SELECT 'cost' AS feed, CAST(x.file_year AS INTEGER) AS file_year, count(*) AS lines,
       count(h.ccn) AS with_hospital, count(g.s) AS with_place, CAST(NULL AS BIGINT) AS with_occupation
FROM cost_clean x LEFT JOIN h ON h.ccn = CAST(x.provider_ccn AS INTEGER)
LEFT JOIN g ON g.s = x.state_code AND g.c = x.county AND g.t = x.city
GROUP BY x.file_year
UNION ALL
SELECT 'wage', CAST(w.file_year AS INTEGER), count(*), NULL, NULL, count(o.naics)
FROM wage_clean w LEFT JOIN o ON o.naics = CAST(w.naics AS INTEGER) AND o.occupation_title = w.occ_title
  AND o.area_name = w.area_title AND o.area_code = w.prim_state
GROUP BY w.file_year"""

LATE_DROP_BACKFILL_SQL = f"""
WITH {_sql.cost_clean_ctes('true', per_year=True)},
named AS (SELECT CAST(provider_ccn AS INTEGER) AS ccn, make_date(file_year, 12, 31) AS as_of, hospital_name FROM cost_clean
          QUALIFY row_number() OVER (PARTITION BY CAST(provider_ccn AS INTEGER), file_year ORDER BY record_no) = 1),
marked AS (SELECT *, lag(hospital_name) OVER (PARTITION BY ccn ORDER BY as_of) AS before FROM named),
started AS (SELECT *, lead(as_of) OVER (PARTITION BY ccn ORDER BY as_of) AS following
            FROM marked WHERE hospital_name IS DISTINCT FROM before)
SELECT ccn AS Provider_CCN, as_of AS EffectiveDate, hospital_name AS Hospital_Name,
       coalesce(following, DATE '9999-12-31') AS ExpirationDate, following IS NULL AS IsCurrent FROM started"""
