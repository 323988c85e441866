"""Column names, header mappings and table schemas."""

# Feed column -> (vendor header, in-house header).
FEED_HEADERS = {
    "agency": ("Agency", "Agency"),
    "advertiser": ("Advertiser", "Advertiser"),
    "product": ("Product", "Product"),
    "estimate": ("Estimate", "Estimate"),
    "market_code": ("Market Code", "MarketCode"),
    "mkt_rank": ("Market Rank", "MktRank"),
    "market": ("Market", "Market"),
    "network": ("Network", "Network"),
    "station": ("Station", "Station"),
    "medium": ("Media Type", "Medium"),
    "week_of": ("Week Of", "WeekOf"),
    "demo_order": ("Type of Demographic", "DemoOrder"),
    "demo": ("Demographic", "demo"),
    "buy_rotation": ("Buy Rotation", "BuyRotation"),
    "buy_fm_to": ("Buy Time Period", "BuyFm-To"),
    "buy_pgm_name": ("Buy Prg Name", "BuyPgmName"),
    "length_of_spot": ("Spot Length", "LengthOfSpot"),
    "buy_commercial": ("ISCI in Buy", "BuyCommercial"),
    "buy_daypart": ("Buy Dayprt", "BuyDayPart"),
    "air_date": ("Air Date", "AirDate"),
    "air_day": ("Air Day", "AirDay"),
    "air_time": ("Air Time", "AirTime"),
    "duration_cml": ("ISCI Length", "DurationCml"),
    "air_isci": ("Air ISCI", "AirISCI"),
    "isci_title": ("Cmml Title", "ISCI/ADID Title"),
    "air_program": ("Aired Prg Name", "AirProgram"),
    "est_ratings": ("Est Ratings", "EstRatings"),
    "act_ratings": ("Act Ratings", "ActRatings"),
    "act_impression": ("Act Impression", "ActImpression"),
    "rtg_source": ("Rtg Source", "RtgSource"),
    "buy_count": ("Buy Count", "BuyCount"),
    "air_count": ("Air Count", "AirCount"),
    "air_detected_event": ("Air Detected Event", "AirDetectedEvent"),
}

# Column -> header, for columns that appear only in in-house files.
HOUSE_ONLY_HEADERS = {
    "act_rating_disply": "ActRatingDisply",
    "national_mkt_count": "NationalMktCount",
    "national_mkt_min": "NationalMktMin",
    "act_impression_display": "ActImpressionDisplay",
    "report_flag": "ReportFlag",
}

HEADER_TO_COLUMN = {
    **{
        header: column for column, headers in FEED_HEADERS.items() for header in headers
    },
    **{header: column for column, header in HOUSE_ONLY_HEADERS.items()},
}

FEED_COLUMNS = tuple(FEED_HEADERS)
CONFORMED_COLUMNS = (*FEED_COLUMNS, *HOUSE_ONLY_HEADERS)

DATE_COLUMNS = ("air_date", "week_of")
MEASURE_COLUMNS = (
    "mkt_rank",
    "duration_cml",
    "act_ratings",
    "act_impression",
    "air_count",
)

ROSTER_COLUMNS = (
    "roster_rank",
    "roster_market",
    "station",
    "affiliation",
    "roster_owner",
    "mkt_type",
    "sta_type",
)

# Station report schema: 43 columns, in the order that downstream consumers expect.
REPORT_TYPES = {
    "air_time": "string",
    "roster_rank": "string",
    "roster_market": "string",
    "station": "string",
    "affiliation": "string",
    "roster_owner": "string",
    "agency": "string",
    "product": "string",
    "act_ratings": "double",
    "demo": "string",
    "air_program": "string",
    "act_impression": "double",
    "air_isci": "string",
    "isci_title": "string",
    "daypart": "string",
    "duration_cml": "double",
    "air_date": "date",
    "air_count": "double",
    "rtg_source": "string",
    "week_of": "string",
    "designation": "string",
    "air_day": "string",
    "show_name": "string",
    "weekbreak": "string",
    "day_num": "bigint",
    "demo_order": "string",
    "day_hh": "double",
    "mkt_type": "string",
    "sta_type": "string",
    "mf_length": "double",
    "ad25_54est_rtg_": "double",
    "hhest_rtg_": "double",
    "ad25_54est_imp": "double",
    "hh_ue": "double",
    "hhest_imp": "double",
    "ad25_54ue": "double",
    "hhest_rtg": "double",
    "ad25_54est_rtg": "double",
    "hh_rtg_f": "double",
    "ad25_54_rtg_f": "double",
    "timp": "double",
    "length_in_min": "double",
    "trp": "double",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)


def ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def string_ddl(*columns: str) -> str:
    """Build a DDL schema string in which every column has type ``string``."""
    return ddl(dict.fromkeys(columns, "string"))
