"""DuckDB reference SQL for the preparation queries."""

from cohortscope.catalog import LAB_ANALYTES
from cohortscope.queries.shared_sql import finite

_FINITE_ANALYTES = ", ".join(f"{finite(name)} AS {name}" for name in LAB_ANALYTES)
_FINITE_PANELS = f"(SELECT panel_id, diagnosed, {_FINITE_ANALYTES} FROM blood_panels)"
_N_MISSING = " + ".join(f"({name} IS NULL)::INT" for name in LAB_ANALYTES)

TARGET_STATUS = f"""
SELECT panel_id,
    CASE WHEN diagnosed IN (0, 1) THEN 'ok' WHEN diagnosed IS NULL THEN 'missing_label' ELSE 'bad_label' END AS status,
    CASE WHEN diagnosed IN (0, 1) THEN diagnosed END AS y_true, {_N_MISSING} AS n_missing
FROM {_FINITE_PANELS}
"""

CASE_ANALYTE_VALUES = f"""
SELECT panel_id, feature, value
FROM (UNPIVOT {_FINITE_PANELS} ON {', '.join(LAB_ANALYTES)} INTO NAME feature VALUE value) WHERE diagnosed = 1
"""

MEDIAN_IMPUTED = f"""
SELECT * EXCLUDE (n_gaps), n_gaps - ({_N_MISSING}) AS n_filled
FROM (
    SELECT panel_id, {_N_MISSING} AS n_gaps,
        {', '.join(f'coalesce({name}, median({name}) OVER ()) AS {name}' for name in LAB_ANALYTES)}
    FROM {_FINITE_PANELS})
"""

_SCALED = """
    CASE WHEN min({0}) OVER () < max({0}) OVER () THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()
    ELSE 0 END AS {0}"""

STANDARDIZED = f"SELECT panel_id, {', '.join(map(_SCALED.format, LAB_ANALYTES))} FROM ({MEDIAN_IMPUTED})"

RULE_SCORES = f"""
SELECT screening_id,
    (({finite('b12_level')} < 200) IS TRUE)::INT + (({finite('mcv')} > 100) IS TRUE)::INT
        + ((intrinsic_factor_ab = 1) IS TRUE)::INT + ((fatigue_symptom = 1) IS TRUE)::INT
        + ((autoimmune_history = 1) IS TRUE)::INT AS rule_score,
    (rule_score >= 3)::INT AS rule_label
FROM screenings
"""

UNIONED_COHORTS = f"""
SELECT 'blood_panels' AS cohort, panel_id AS row_id, site_id, {finite('haemoglobin')} AS haemoglobin,
    {finite('mcv')} AS mcv, {finite('serum_b12')} AS serum_b12, {finite('folate')} AS folate,
    {finite('ferritin')} AS ferritin, NULL::INT AS age, diagnosed
FROM blood_panels
UNION ALL
SELECT 'screenings', screening_id, site_id, {finite('hemoglobin')}, {finite('mcv')}, {finite('b12_level')},
    {finite('folate_level')}, NULL, age, diagnosed
FROM screenings
"""

RESAMPLE_GATE = """
SELECT *, imbalance_pct < 40 OR entropy_bits < 0.65 AS resample
FROM (
    SELECT site_id, count(*) AS n_rows, avg(diagnosed) AS positive_share,
        100 * least(sum(diagnosed), sum(1 - diagnosed)) / greatest(sum(diagnosed), sum(1 - diagnosed)) AS imbalance_pct,
        entropy(diagnosed) AS entropy_bits
    FROM blood_panels WHERE diagnosed IN (0, 1) GROUP BY site_id)
"""

BALANCED_CLASS_WEIGHTS = """
SELECT screening_id, diagnosed,
    count(*) OVER () / (count(DISTINCT diagnosed) OVER () * count(*) OVER (PARTITION BY diagnosed)) AS weight
FROM screenings WHERE diagnosed IN (0, 1)
"""

# Assign fold numbers round-robin, then sort them within each class and match them to its rows in ID order.
STRATIFIED_FOLDS = """
WITH dealt AS (
    SELECT screening_id, diagnosed, (row_number() OVER (ORDER BY first_id, screening_id) - 1) % 5 AS fold
    FROM (SELECT *, min(screening_id) OVER (PARTITION BY diagnosed) AS first_id
        FROM screenings WHERE diagnosed IN (0, 1)))
SELECT screening_id, diagnosed, fold::INT AS fold
FROM (SELECT screening_id, diagnosed, row_number() OVER (PARTITION BY diagnosed ORDER BY screening_id) AS i FROM dealt)
JOIN (SELECT fold, diagnosed, row_number() OVER (PARTITION BY diagnosed ORDER BY fold) AS i FROM dealt)
USING (diagnosed, i)
"""
