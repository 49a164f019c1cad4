"""DuckDB reference SQL for a cohort's CSV export round trip."""

from cohortscope.catalog import SCREENING_FEATURES, SCREENING_TEXT
from cohortscope.sources.csv import NULL_VALUES

_ROUND_TRIP_EXPRS = {
    name: f"CASE WHEN {name} NOT IN {NULL_VALUES} THEN {name} END"
    for name in SCREENING_TEXT
} | {
    name: f"CASE WHEN NOT isnan({name}) THEN {name} END"
    for name in ("mcv", "hemoglobin", "b12_level", "folate_level")
}

EXPORTED_SCREENINGS = f"""
SELECT screening_id, {', '.join(f'{_ROUND_TRIP_EXPRS.get(name, name)} AS {name}' for name in SCREENING_FEATURES)}, diagnosed
FROM screenings
"""
