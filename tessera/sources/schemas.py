"""Declared schemas of the raw inputs the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType(),
          "date": DateType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType()}


def columns(spec: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' with simple type names."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

READINGS_SCHEMA = columns(
    "state_code int, county_code int, site_num int, parameter_code int, poc int, latitude double, "
    "longitude double, parameter_name string, sample_duration string, date_local date, "
    "units_of_measure string, observation_count int, arithmetic_mean double, first_max_value double, "
    "method_code int, method_name string, local_site_name string, state_name string, county_name string, "
    "city_name string, date_of_last_change date"
)

APPS_SCHEMA = columns(
    "packageName string, name string, category string, datePublished string, fileSize string, "
    "price double, aggregateRating double, numDownloadsMin bigint, softwareVersion string, "
    "dateCrawled string, url string"
)

PAYMENTS_SCHEMA = columns(
    "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"
)

# The 36 survey features in the order the outcome model uses them (district first).
SURVEY_FEATURES = [
    "district", "rural", "age", "marital_status", "delivered_any_baby", "born_alive_female",
    "born_alive_male", "surviving_female", "surviving_male", "mother_age_when_baby_was_born",
    "is_tubectomy", "is_vasectomy", "is_copper_t", "is_pills_daily", "is_piils_weekly",
    "is_emergency_contraceptive", "is_condom", "is_contraceptive", "is_periodic_abstinence",
    "is_withdrawal", "is_amenorrahoea", "is_currently_pregnant", "pregnant_month",
    "willing_to_get_pregnant", "is_currently_menstruating", "when_you_bcome_mother_last_time",
    "aware_abt_hiv", "aware_of_the_danger_signs", "religion", "diagnosed_for", "smoke", "chew", "alcohol",
    "water_filteration", "is_husband_living_with_you", "compensation_after_ster",
]

SURVEY_SCHEMA = columns(
    "survey_id bigint, outcome_pregnancy string, " + ", ".join(f"{c} string" for c in SURVEY_FEATURES)
)

ALERTS_SCHEMA = columns(
    "alert_id bigint, deviceCode_deviceCode string, deviceCode_location_latitude double, "
    "deviceCode_location_longitude double, deviceCode_location_wardName string, "
    "deviceCode_pyld_alarmType string, deviceCode_pyld_speed int, deviceCode_time_recordedTime timestamp_ntz"
)

NEWS_SCHEMA = columns(
    "time timestamp_ntz, sourceTimestamp timestamp_ntz, firstCreated timestamp_ntz, sourceId string, "
    "headline string, urgency int, takeSequence int, provider string, subjects string, audiences string, "
    "bodySize int, assetCodes string, assetName string, relevance double, sentimentClass int, "
    "sentimentNegative double, sentimentNeutral double, sentimentPositive double"
)

RATINGS_SCHEMA = columns("userid bigint, movieid bigint, rating double, rated_at timestamp_ntz")
