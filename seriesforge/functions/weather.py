"""Weather unit conversions and interaction features for the models."""

KPH_PER_METRE_SECOND = 3.6


def mps_to_kph(speed_mps: str) -> str:
    """Convert a wind speed from m/s to km/h."""
    return f"({speed_mps} * {KPH_PER_METRE_SECOND}D)"


def hourly_rain(total_mm: str, hours: int) -> str:
    """Convert total rainfall to an hourly rate. Nulls become 0, as providers omit zero totals."""
    return f"coalesce({total_mm} / {hours}, 0)"


def interaction_features(pm25_col: str = "pm2_5") -> dict[str, str]:
    """Return the temperature * humidity and wind speed * PM2.5 interaction terms."""
    return {
        "temp_humid_interaction": "temp_c * humidity",
        "wind_pollution_interaction": f"wind_speed_kph * {pm25_col}",
    }
