from datetime import date, datetime

from pyspark.sql.functions import col

from starmart.functions.dates import age_band, floor_timestamp
from starmart.functions.scalars import to_number
from starmart.operators.cleaning import normalize_dates
from tests.compare import collect_sorted_rows
from tests.samples import INVALID_DATES, INVALID_NUMBERS, VALID_NUMBERS, VALID_DATES


def make_single_column_df(spark, values, data_type="string"):
    return spark.createDataFrame([(value,) for value in values], f"value {data_type}")


def test_normalize_dates_parses_only_the_two_supported_formats(spark):
    expected = VALID_DATES | dict.fromkeys(
        [*INVALID_DATES, None, "{'$date':'2021-03-09T14:05:00.250Z'}"]
    )
    parsed_df = normalize_dates(
        make_single_column_df(spark, expected), "value", "instant"
    )
    assert dict(collect_sorted_rows(parsed_df.select("value", "instant"))) == expected


def test_to_number_parses_only_finite_ascii_decimals(spark):
    expected = (
        VALID_NUMBERS
        | dict.fromkeys([*INVALID_NUMBERS, None])
        | {"0." + "3" * 900: 1 / 3, "1" + "0" * 305: 1e305}
    )
    assert (
        dict(
            collect_sorted_rows(
                make_single_column_df(spark, expected).select(
                    "value", to_number(col("value"))
                )
            )
        )
        == expected
    )


def test_age_bands_count_completed_years(spark):
    expected = {
        date(1995, 5, 16): "[30-39]",
        date(1995, 5, 17): "[20-29]",
        date(1945, 5, 16): "[80+]",
        date(1945, 5, 17): "[70-79]",
        date(2015, 5, 16): "[10-19]",
        date(2015, 5, 17): "UNKNOWN",
        date(2060, 1, 1): "UNKNOWN",
        None: "UNKNOWN",
    }
    age_bands_df = make_single_column_df(spark, expected, "date").select(
        "value", age_band(col("value"), date(2025, 5, 16))
    )
    assert dict(collect_sorted_rows(age_bands_df)) == expected


def test_floor_timestamp_ignores_dst_and_handles_pre_epoch_values(spark):
    expected = {
        "2021-03-14 02:59:59.999999": datetime(2021, 3, 14, 2),
        "1969-12-31 23:00:00.5": datetime(1969, 12, 31, 23),
    }
    floored_df = make_single_column_df(spark, expected).select(
        "value", floor_timestamp(col("value").cast("timestamp_ntz"), 3600)
    )
    assert dict(collect_sorted_rows(floored_df)) == expected
