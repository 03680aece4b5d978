"""Names and schemas of the hospital-finance / occupational-wage star schema.

Feeds land as text. The cost feed is one CSV per year of hospital cost-report lines, the
wage feed one workbook per year of occupational wage estimates. Both keep every cell as
text; cleaning decides what is missing, what is a number and what is a repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---- cost feed -------------------------------------------------------------------------

# Feed columns of a cost-report line, in file order, as stored in the landed table.
COST_FEED_COLUMNS = [
    "provider_ccn", "hospital_name", "state_code", "county", "city", "rural_versus_urban",
    "medicare_cbsa_number", "medicaid_charges", "stand_alone_chip_charges", "total_costs",
    "cost_to_charge_ratio", "net_income", "net_revenue_from_medicaid",
    "net_revenue_from_stand_alone_chip", "net_income_from_service_to_patients",
    "total_other_expenses", "fiscal_year_begin_date", "fiscal_year_end_date",
]

# The same columns under the header names of the source CSV files, in the same order.
COST_SOURCE_HEADERS = [
    "Provider CCN", "Hospital Name", "State Code", "County", "City", "Rural Versus Urban",
    "Medicare CBSA Number", "Medicaid Charges", "Stand-Alone CHIP Charges", "Total Costs",
    "Cost To Charge Ratio", "Net Income", "Net Revenue from Medicaid",
    "Net Revenue from Stand-Alone CHIP", "Net Income from Service to Patients",
    "Total Other Expenses", "Fiscal Year Begin Date", "Fiscal Year End Date",
]

# Currency columns of the cost feed, parsed to double.
MONEY_COLUMNS = [
    "medicaid_charges", "stand_alone_chip_charges", "total_costs", "net_income",
    "net_revenue_from_medicaid", "net_revenue_from_stand_alone_chip",
    "net_income_from_service_to_patients", "total_other_expenses",
]

# ---- wage feed -------------------------------------------------------------------------

# Feed columns of a wage line, in sheet order, as stored in the landed table.
WAGE_FEED_COLUMNS = [
    "area_title", "area_type", "prim_state", "naics", "naics_title", "own_code", "occ_code",
    "occ_title", "tot_emp", "emp_prse", "h_mean", "a_mean", "h_pct10", "h_pct25", "h_median",
    "h_pct75", "h_pct90", "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90",
]

# The twelve wage columns whose gaps are filled with the year's median.
WAGE_COLUMNS = [
    "h_mean", "a_mean", "h_pct10", "h_pct25", "h_median", "h_pct75", "h_pct90",
    "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90",
]

# Numeric wage-feed columns that are read but never filled.
WAGE_COUNT_COLUMNS = ["tot_emp", "emp_prse"]

# Text columns of a cleaned wage line.
WAGE_TEXT_COLUMNS = [c for c in WAGE_FEED_COLUMNS if c not in WAGE_COLUMNS + WAGE_COUNT_COLUMNS]

LINE_COLUMNS = ["record_no", "source_file", "file_year"]


def feed_schema(columns: list[str]) -> T.StructType:
    """Declared all-text schema of a landed feed: line number, file, year and text cells."""
    return T.StructType(
        [T.StructField("record_no", T.LongType()), T.StructField("source_file", T.StringType()),
         T.StructField("file_year", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )


COST_FEED_SCHEMA = feed_schema(COST_FEED_COLUMNS)
WAGE_FEED_SCHEMA = feed_schema(WAGE_FEED_COLUMNS)

# ---- warehouse -------------------------------------------------------------------------

OPEN_END = "9999-12-31"

SCD_COLUMNS = "EffectiveDate date, ExpirationDate date, IsCurrent boolean"

WAREHOUSE_DDL = {
    "HospitalInfo": f"HospitalID bigint, Provider_CCN int, Hospital_Name string, {SCD_COLUMNS}",
    "GeographicInfo": "GeographicID bigint, State_Code string, County string, City string, "
                      f"RuralVsUrban string, {SCD_COLUMNS}",
    "OccupationalInfo": "DemographicID bigint, NAICS int, OccupationTitle string, "
                        "IndustryGroup string, AreaName string, AreaCode string, " + SCD_COLUMNS,
    "DateDimension": "DateID bigint, Year int, Quarter int, Month int, Day int",
    "FinancialMeasurementStaging": "record_no bigint, HospitalName string, StateCode string, "
        "County string, City string, Year int, Quarter int, Day int, TotalIncome double, "
        "Profit double, ProfitMargin double, ProviderCCN int, Month int",
    "DemographicMeasurementStaging": "record_no bigint, NAICS int, OccupationTitle string, "
        "AreaName string, AreaCode string, Year int, MeanHourlyWage double, MeanWage double, "
        "MedianAnnualWage double, PCT25AnnualWage double, PCT25HourlyWage double, "
        "PCT75AnnualWage double, PCT75HourlyWage double",
    "HealthCareCostStaging": "record_no bigint, Year int, Quarter int, Month int, Day int, "
        "ProviderCCN int, HospitalName string, StateCode string, County string, City string, "
        "MedicaidCharges double, StandAloneCHIPCharges double, TotalCosts double, "
        "NetIncome double, NetRevenueFromMedicaid double, NetRevenueFromStandAloneCHIP double, "
        "NetIncomeFromServiceToPatients double, CostToChargeRatio double",
    "FinancialMeasurement": "ID bigint, HospitalID bigint, GeographicID bigint, Date_Key bigint, "
                            "TotalIncome double, Profit double, ProfitMargin double",
    "DemographicMeasurement": "ID bigint, DemographicID bigint, DateID bigint, "
        "MeanHourlyWage double, MeanWage double, MedianAnnualWage double, "
        "PCT25AnnualWage double, PCT25HourlyWage double, PCT75AnnualWage double, "
        "PCT75HourlyWage double",
    "HealthCareCost": "ID bigint, HospitalID bigint, GeographicID bigint, DateID bigint, "
        "MedicaidCharges double, StandAloneCHIPCharges double, TotalCosts double, "
        "NetIncome double, NetRevenueFromMedicaid double, NetRevenueFromStandAloneCHIP double, "
        "NetIncomeFromServiceToPatients double, CostToChargeRatio double",
}

DIMENSION_TABLES = ["HospitalInfo", "GeographicInfo", "OccupationalInfo", "DateDimension"]
STAGING_TABLES = ["FinancialMeasurementStaging", "DemographicMeasurementStaging",
                  "HealthCareCostStaging"]
FACT_TABLES = ["FinancialMeasurement", "DemographicMeasurement", "HealthCareCost"]
WAREHOUSE_TABLES = DIMENSION_TABLES + STAGING_TABLES + FACT_TABLES

WAGE_MEASURES = {
    "MeanHourlyWage": "h_mean", "MeanWage": "a_mean", "MedianAnnualWage": "a_median",
    "PCT25AnnualWage": "a_pct25", "PCT25HourlyWage": "h_pct25",
    "PCT75AnnualWage": "a_pct75", "PCT75HourlyWage": "h_pct75",
}

COST_MEASURES = {
    "MedicaidCharges": "medicaid_charges", "StandAloneCHIPCharges": "stand_alone_chip_charges",
    "TotalCosts": "total_costs", "NetIncome": "net_income",
    "NetRevenueFromMedicaid": "net_revenue_from_medicaid",
    "NetRevenueFromStandAloneCHIP": "net_revenue_from_stand_alone_chip",
    "NetIncomeFromServiceToPatients": "net_income_from_service_to_patients",
    "CostToChargeRatio": "cost_to_charge_ratio",
}

FINANCIAL_MEASURES = ["TotalIncome", "Profit", "ProfitMargin"]


@dataclass(frozen=True)
class DimensionSpec:
    """A versioned dimension: surrogate key, natural key, tracked columns and SCD type.

    ``columns`` is the stored column order; ``stored_names`` maps the column names of an
    existing snake_case table onto the warehouse names.
    """

    name: str
    surrogate: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    scd_type: int = 2
    stored_names: tuple[tuple[str, str], ...] = ()
    effective: str = "EffectiveDate"
    expiration: str = "ExpirationDate"
    current: str = "IsCurrent"


HOSPITAL = DimensionSpec(
    "HospitalInfo", "HospitalID", ("Provider_CCN",), ("Hospital_Name",),
    ("HospitalID", "Provider_CCN", "Hospital_Name", "EffectiveDate", "ExpirationDate", "IsCurrent"),
    stored_names=(("hospital_id", "HospitalID"), ("provider_ccn", "Provider_CCN"),
                  ("hospital_name", "Hospital_Name"), ("effective_date", "EffectiveDate"),
                  ("expiration_date", "ExpirationDate"), ("is_current", "IsCurrent")),
)

GEOGRAPHY = DimensionSpec(
    "GeographicInfo", "GeographicID", ("State_Code", "County", "City"), ("RuralVsUrban",),
    ("GeographicID", "State_Code", "County", "City", "RuralVsUrban", "EffectiveDate",
     "ExpirationDate", "IsCurrent"),
    stored_names=(("geographic_id", "GeographicID"), ("state_code", "State_Code"),
                  ("county", "County"), ("city", "City"), ("rural_vs_urban", "RuralVsUrban"),
                  ("effective_date", "EffectiveDate"), ("expiration_date", "ExpirationDate"),
                  ("is_current", "IsCurrent")),
)

OCCUPATION = DimensionSpec(
    "OccupationalInfo", "DemographicID", ("NAICS", "OccupationTitle", "AreaName", "AreaCode"),
    ("IndustryGroup",),
    ("DemographicID", "NAICS", "OccupationTitle", "IndustryGroup", "AreaName", "AreaCode",
     "EffectiveDate", "ExpirationDate", "IsCurrent"),
    stored_names=(("demographic_id", "DemographicID"), ("naics", "NAICS"),
                  ("occupation_title", "OccupationTitle"), ("industry_group", "IndustryGroup"),
                  ("area_name", "AreaName"), ("area_code", "AreaCode"),
                  ("effective_date", "EffectiveDate"), ("expiration_date", "ExpirationDate"),
                  ("is_current", "IsCurrent")),
)

DATES = DimensionSpec(
    "DateDimension", "DateID", ("Year", "Month", "Day"), ("Quarter",),
    ("DateID", "Year", "Quarter", "Month", "Day"), scd_type=1,
)

VERSIONED = {spec.name: spec for spec in (HOSPITAL, GEOGRAPHY, OCCUPATION)}
