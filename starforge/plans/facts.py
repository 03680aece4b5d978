"""The three fact tables, in two keyings.

``coarse`` keys facts loosely, as the warehouse's published fact tables are defined:
dates by year, hospitals by name or by every version of a provider, places by state only.
Shared names and states multiply rows by design. ``exact`` joins the current version of each dimension on its full natural
key and yields one fact per staging row, -1 where nothing matches.

Fan-out joins are reduced before they happen where the result allows: the dates of a
year are reduced to their highest DateID, and in the cost fact the places of a state to
their smallest GeographicID, which is the one the tie-break keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import ordinal, rank_by_number, running_total
from starforge.plans.model import COST_MEASURES, FINANCIAL_MEASURES, WAGE_MEASURES


def _year_top_date(dates: DataFrame, name: str) -> DataFrame:
    """Highest DateID per year: one row per calendar year, so always safe to broadcast."""
    return F.broadcast(dates.groupBy("Year").agg(F.max("DateID").alias(name)))


def _latest(order_key: str) -> F.Column:
    """Ordering for max_by: highest date key, then smallest record_no."""
    return F.struct(F.col(order_key), -F.col("record_no"))


def fact_financial_coarse(staging: DataFrame, dates: DataFrame, hospitals: DataFrame,
                          places: DataFrame) -> DataFrame:
    """Per hospital name the staging row with the latest date of its year, joined to every
    current hospital of that name and every place of its state; ID by (HospitalID, GeographicID).

    IDs follow from running counts of places over the hospitals, taken before the rows are
    multiplied, so the many resulting rows are neither sorted nor moved.
    """
    paired = staging.join(_year_top_date(dates, "Date_Key"), "Year")
    kept = paired.groupBy("HospitalName").agg(
        F.max_by(F.struct("StateCode", "Date_Key", *FINANCIAL_MEASURES), _latest("Date_Key")).alias("k")
    ).select("HospitalName", "k.*")
    current = hospitals.where(F.col("IsCurrent") == F.lit(True)).select("HospitalID", "Hospital_Name")
    with_hospital = kept.join(current, kept.HospitalName == current.Hospital_Name)
    in_state = Window.partitionBy("State_Code")
    state_places = places.where(F.col("State_Code").isNotNull()).select(
        "GeographicID", "State_Code", F.row_number().over(in_state.orderBy("GeographicID")).alias("_rank"))
    # One row per state: the number of its places.
    sizes = state_places.groupBy(F.col("State_Code").alias("StateCode")).agg(F.count(F.lit(1)).alias("_places"))
    placed = running_total(with_hospital.join(F.broadcast(sizes), "StateCode"), ["HospitalID"], F.col("_places"), "_earlier")
    # Each hospital becomes a row per place of its state. They are few and lie in a few buckets, so
    # they are dealt over all cores first. The places of a country are a short list: broadcast.
    spread = placed.repartition(2 * placed.sparkSession.sparkContext.defaultParallelism, "HospitalID", "_earlier")
    facts = spread.join(F.broadcast(state_places), spread.StateCode == state_places.State_Code)
    return facts.select((F.col("_earlier") + F.col("_rank")).alias("ID"), "HospitalID", "GeographicID", "Date_Key", *FINANCIAL_MEASURES)


def fact_demographic_coarse(staging: DataFrame, occupations: DataFrame, dates: DataFrame) -> DataFrame:
    """Staging rows on every occupation version of their key; per DemographicID the row with
    the latest date of its year; ID by DemographicID."""
    keys = ["NAICS", "OccupationTitle", "AreaName", "AreaCode"]
    versions = occupations.select("DemographicID", *keys)
    joined = staging.join(versions, keys).join(_year_top_date(dates, "DateID"), "Year")
    kept = joined.groupBy("DemographicID").agg(
        F.max_by(F.struct("DateID", *WAGE_MEASURES), _latest("DateID")).alias("k")
    ).select("DemographicID", "k.*")
    return rank_by_number(kept, ["DemographicID"], "ID").select("ID", "DemographicID", "DateID", *WAGE_MEASURES)


def fact_health_care_cost_coarse(staging: DataFrame, hospitals: DataFrame, places: DataFrame,
                                 dates: DataFrame) -> DataFrame:
    """Staging rows on every version of their provider, a place of their state and the dates
    of their year; per HospitalID the latest date, then smallest record_no, then smallest
    GeographicID; ID by HospitalID."""
    versions = hospitals.select("HospitalID", F.col("Provider_CCN").alias("ProviderCCN"))
    # One row per state code: bounded by the list of states, broadcast.
    first_place = F.broadcast(places.groupBy(F.col("State_Code").alias("StateCode")).agg(
        F.min("GeographicID").alias("GeographicID")))
    joined = (staging.join(versions, "ProviderCCN")
              .join(first_place, "StateCode")
              .join(_year_top_date(dates, "DateID"), "Year"))
    kept = joined.groupBy("HospitalID").agg(
        F.max_by(F.struct("GeographicID", "DateID", *COST_MEASURES), _latest("DateID")).alias("k")
    ).select("HospitalID", "k.*")
    return rank_by_number(kept, ["HospitalID"], "ID").select(
        "ID", "HospitalID", "GeographicID", "DateID", *COST_MEASURES)


# ---- exact keying ----------------------------------------------------------------------------


def _current_key(dim: DataFrame, keys: list[str], surrogate: str, rename: dict[str, str]) -> DataFrame:
    """Largest current surrogate key per natural key, key columns renamed to staging names."""
    cur = dim.where(F.col("IsCurrent") == F.lit(True))
    return cur.groupBy(*[F.col(k).alias(rename.get(k, k)) for k in keys]).agg(
        F.max(surrogate).alias(surrogate))


def _resolve(df: DataFrame, lookup: DataFrame, on: list[str], key: str, name: str) -> DataFrame:
    out = df.join(lookup, on, "left")
    return out.withColumn(name, F.coalesce(F.col(key), F.lit(-1)).cast("long")).drop(
        *([key] if key != name else []))


def _exact_keys(staging: DataFrame, hospitals: DataFrame, places: DataFrame, dates: DataFrame,
                date_name: str) -> DataFrame:
    h = _current_key(hospitals, ["Provider_CCN"], "HospitalID", {"Provider_CCN": "ProviderCCN"})
    g = _current_key(places, ["State_Code", "County", "City"], "GeographicID",
                     {"State_Code": "StateCode"})
    # At most one row per calendar day: broadcast.
    d = F.broadcast(dates.groupBy("Year", "Month", "Day").agg(F.max("DateID").alias("_date_id")))
    out = _resolve(staging, h, ["ProviderCCN"], "HospitalID", "HospitalID")
    out = _resolve(out, g, ["StateCode", "County", "City"], "GeographicID", "GeographicID")
    return _resolve(out, d, ["Year", "Month", "Day"], "_date_id", date_name)


def fact_financial_exact(staging: DataFrame, hospitals: DataFrame, places: DataFrame,
                         dates: DataFrame) -> DataFrame:
    """One fact per financial staging row, current versions on full keys, -1 when unmatched."""
    keyed = _exact_keys(staging, hospitals, places, dates, "Date_Key")
    return ordinal(keyed, ["HospitalID", "GeographicID", "Date_Key", "record_no"], "ID").select(
        "record_no", "ID", "HospitalID", "GeographicID", "Date_Key", *FINANCIAL_MEASURES)


def fact_health_care_cost_exact(staging: DataFrame, hospitals: DataFrame, places: DataFrame,
                                dates: DataFrame) -> DataFrame:
    """One fact per cost staging row, current versions on full keys, -1 when unmatched."""
    keyed = _exact_keys(staging, hospitals, places, dates, "DateID")
    return ordinal(keyed, ["HospitalID", "GeographicID", "DateID", "record_no"], "ID").select(
        "record_no", "ID", "HospitalID", "GeographicID", "DateID", *COST_MEASURES)


def fact_demographic_exact(staging: DataFrame, occupations: DataFrame, dates: DataFrame) -> DataFrame:
    """One fact per wage staging row: current occupation version (largest if several, else
    -1) and the highest DateID of its year (else -1)."""
    keys = ["NAICS", "OccupationTitle", "AreaName", "AreaCode"]
    occ = _current_key(occupations, keys, "DemographicID", {})
    out = _resolve(staging, occ, keys, "DemographicID", "DemographicID")
    out = _resolve(out, _year_top_date(dates, "_date_id"), ["Year"], "_date_id", "DateID")
    return ordinal(out, ["DemographicID", "DateID", "record_no"], "ID").select(
        "record_no", "ID", "DemographicID", "DateID", *WAGE_MEASURES)
