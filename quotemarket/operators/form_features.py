"""Rating features derived from comparison-site quote forms, shared by training and live pricing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from quotemarket.functions.dates import (
    elapsed_years,
    parse_date,
    year_from_text,
    years_since,
)
from quotemarket.functions.numbers import ratio
from quotemarket.functions.text import id_ab_flag
from quotemarket.operators.cleaning import fill_default_date
from quotemarket.operators.geography import density, with_postal_area

CLAIMS = "contractor_mtpl_number_of_claims"
CLAIM_YEARS = tuple(
    f"contractor_mtpl_{nth}_claim"
    for nth in ("first", "second", "third", "fourth", "fifth")
)

AREA_FEATURES = (
    "latitude",
    "longitude",
    "voivodeship",
    "county",
    "postal_code_population",
    "postal_code_area",
)

# Features allowed as model inputs. All of them can be derived from the form alone.
FORM_FEATURES = (
    "contractor_age",
    "licence_at_age",
    "driver_experience",
    "contractor_marital_status",
    "ab_flag",
    "contractor_children_under_26",
    "additional_driver_under_26",
    "vehicle_maker",
    "vehicle_model",
    "vehicle_fuel_type",
    "vehicle_usage",
    "vehicle_parking_place",
    "vehicle_age",
    "vehicle_engine_size",
    "vehicle_power",
    "vehicle_net_weight",
    "vehicle_gross_weight",
    "weight_to_power",
    "vehicle_number_of_doors",
    "vehicle_number_of_seats",
    "vehicle_planned_annual_mileage",
    "vehicle_imported",
    "vehicle_steering_wheel_right",
    "policy_years",
    CLAIMS,
    "years_since_claim",
    *AREA_FEATURES,
    "density",
)


def years_since_last_claim(
    claim_count_col: str, claim_year_cols: Sequence[str], as_of: date
) -> Column:
    """Return the years since the latest claim. Year fields beyond the declared claim count are stale and ignored."""
    declared_years = [
        when(col(claim_count_col) > index, col(year_col))
        for index, year_col in enumerate(claim_year_cols)
    ]
    return years_since(greatest(lit(None), *declared_years), as_of)


def with_form_features(
    forms_df: DataFrame, postal_areas_df: DataFrame, as_of: date
) -> DataFrame:
    """Add age, claim history and postal area features. All rows are kept; features that cannot be derived are null."""
    parsed_df = fill_default_date(forms_df, "policy_start_date", as_of).withColumns(
        {
            "_start": parse_date("policy_start_date", "."),
            "_birth": parse_date("contractor_birth_date", "."),
            "_licence": parse_date("contractor_driver_licence_date", "."),
        }
    )
    features_df = parsed_df.withColumns(
        {
            "birth_year": year_from_text("contractor_birth_date"),
            "contractor_age": elapsed_years("_birth", "_start"),
            "licence_at_age": elapsed_years("_birth", "_licence"),
            "driver_experience": elapsed_years("_licence", "_start"),
            "vehicle_age": years_since("vehicle_make_year", as_of),
            "policy_years": years_since("mtpl_first_purchase_year", as_of),
            "weight_to_power": ratio("vehicle_gross_weight", "vehicle_power"),
            "ab_flag": id_ab_flag("contractor_personal_id"),
            "years_since_claim": years_since_last_claim(CLAIMS, CLAIM_YEARS, as_of),
        }
    ).drop("_start", "_birth", "_licence")
    return with_postal_area(
        features_df,
        postal_areas_df,
        "contractor_postal_code",
        [*AREA_FEATURES, density()],
    )
