"""Explicit schemas and column groups for the input tables that are read as streams."""

WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
CAR_PREDICTORS = (
    "age_months",
    "mileage_km",
    "engine_cc",
    "power_kw",
    "owners",
    "photos",
)
CAR_CATEGORIES = ("brand", "model_name", "fuel", "gearbox", "condition_grade")


def _build_columns_ddl(columns: tuple[str, ...], dtype: str) -> str:
    return ", ".join(f"{name} {dtype}" for name in columns)


SCHEMAS = {
    "wine_samples": (
        f"sample_id bigint, winery_id bigint, tested_at timestamp_ntz, {_build_columns_ddl(WINE_FEATURES, 'double')}, "
        "quality int"
    ),
    "lab_feed": "line_id bigint, upload_id bigint, exported_at timestamp_ntz, raw_line string",
    "car_listings": (
        f"listing_id bigint, dealer_id bigint, listed_at timestamp_ntz, {_build_columns_ddl(CAR_CATEGORIES, 'string')}, "
        f"{_build_columns_ddl(CAR_PREDICTORS, 'int')}, price int"
    ),
    "inbox_messages": "message_id bigint, sent_at timestamp_ntz, body string, is_spam boolean",
    "access_log": (
        "request_id bigint, visitor_id bigint, requested_at timestamp_ntz, http_method string, "
        "url_path string, status_code int, bytes_sent bigint, user_agent string"
    ),
}
