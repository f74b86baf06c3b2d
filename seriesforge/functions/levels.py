"""Names, colours and health advice for AQI levels 1 to 5."""

from typing import NamedTuple

from seriesforge.functions.numbers import clip, number


class AqiLevel(NamedTuple):
    """Display attributes of an AQI level. Health guide labels deliberately differ from statuses."""

    status: str
    color: str
    guide_label: str
    advice: str


AQI_LEVELS = {
    1: AqiLevel("Good", "#4ADE80", "Good", "Safe for all outdoor activities."),
    2: AqiLevel(
        "Fair",
        "#FACC15",
        "Moderate",
        "Sensitive groups (asthma/elderly) should limit exertion.",
    ),
    3: AqiLevel(
        "Moderate",
        "#FB923C",
        "Sensitive",
        "Children & elderly should reduce outdoor play.",
    ),
    4: AqiLevel(
        "Poor",
        "#F87171",
        "Unhealthy",
        "Wear a mask. Avoid outdoor exercise completely.",
    ),
    5: AqiLevel(
        "Hazardous",
        "#C084FC",
        "Hazardous",
        "Emergency conditions. Stay indoors! Serious health risk.",
    ),
}
OFFLINE = {"status": "Offline", "color": "#94A3B8"}
BEST_LEVEL = min(AQI_LEVELS)
WORST_LEVEL = max(AQI_LEVELS)

# Upper bounds in µg/m³ of the concentration bands, which use the colours of levels 1 to 4.
CONCENTRATION_LIMITS = (50, 100, 200)


def level_text(level: str, field: str) -> str:
    """Look up an ``AqiLevel`` field. Unknown levels are offline, with null label and advice."""
    cases = " ".join(
        f"WHEN {key} THEN {getattr(aqi_level, field)!r}"
        for key, aqi_level in AQI_LEVELS.items()
    )
    default = repr(OFFLINE[field]) if field in OFFLINE else "NULL"
    return f"CASE {level} {cases} ELSE {default} END"


def is_valid_level(value: str) -> str:
    """Check whether a feed value is within the AQI range of 1 to 5."""
    return f"{value} BETWEEN {BEST_LEVEL} AND {WORST_LEVEL}"


def clip_level(value: str) -> str:
    """Clip a prediction to the AQI range."""
    return clip(value, number(BEST_LEVEL), number(WORST_LEVEL))


def nearest_level(value: str) -> str:
    """Round a value to the nearest valid AQI level, using half-even rounding."""
    return f"int(rint({clip_level(value)}))"


def category(value: str) -> str:
    """Map a value to the status of the nearest AQI level, preserving nulls."""
    return f"IF({value} IS NULL, NULL, {level_text(nearest_level(value), 'status')})"


def concentration_color(value: str) -> str:
    """Map a concentration to its band's colour. Nulls fall into the highest band."""
    colors = [aqi_level.color for aqi_level in AQI_LEVELS.values()]
    bands = zip(CONCENTRATION_LIMITS, colors, strict=False)
    cases = " ".join(f"WHEN {value} < {limit} THEN '{color}'" for limit, color in bands)
    return f"CASE {cases} ELSE '{colors[len(CONCENTRATION_LIMITS)]}' END"
