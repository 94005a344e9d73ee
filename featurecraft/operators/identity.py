"""Identity resolution and traffic-segment columns of the impression log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values of the impression log: an unknown device, the site id of app traffic and the
# app id of web traffic.
UNKNOWN_DEVICE = "b6f2c8e1"
APP_TRAFFIC_SITE = "e3d9a0f4"
WEB_TRAFFIC_APP = "7a41c0d2"


def resolved_user(device_id: str = "device_id", device_ip: str = "device_ip",
                  device_model: str = "device_model", placeholder: str = UNKNOWN_DEVICE) -> Column:
    """'id-<device>' for known devices, else 'ip-<ip>-<model>' (a NULL model reads as empty)."""
    return F.when(
        F.col(device_id) == placeholder,
        F.concat(F.lit("ip-"), F.col(device_ip), F.lit("-"), F.coalesce(F.col(device_model), F.lit(""))),
    ).otherwise(F.concat(F.lit("id-"), F.col(device_id)))


def is_app(site_id: str = "site_id") -> Column:
    return F.col(site_id) == APP_TRAFFIC_SITE


def segment(site_id: str = "site_id", app_name: str = "app", web_name: str = "site") -> Column:
    return F.when(is_app(site_id), F.lit(app_name)).otherwise(F.lit(web_name))


def publisher_columns() -> dict[str, Column]:
    """pub_id, pub_domain and pub_category from the app columns for app traffic, else the site columns."""
    app = is_app()
    return {
        "pub_id": F.when(app, F.col("app_id")).otherwise(F.col("site_id")),
        "pub_domain": F.when(app, F.col("app_domain")).otherwise(F.col("site_domain")),
        "pub_category": F.when(app, F.col("app_category")).otherwise(F.col("site_category")),
    }
