"""DuckDB reference SQL for the profiling queries."""

from cohortscope.catalog import (
    LAB_ANALYTES,
    SCREENING_CATEGORICAL,
    SCREENING_FEATURES,
    SCREENING_NUMERIC,
)
from cohortscope.queries.shared_sql import (
    UNPIVOTED_PANELS,
    UNPIVOTED_SCREENING_CATEGORICAL,
    UNPIVOTED_SCREENING_NUMERIC,
)

_MISSING_PCT_SQL = "100 * (count(*) - count(v)) / count(*) AS missing_pct"

_MEAN_STDDEV_SQL = """
    avg(v) AS mean_all, stddev_samp(v) AS sd_all,
    avg(v) FILTER (diagnosed = 0) AS mean_0, stddev_samp(v) FILTER (diagnosed = 0) AS sd_0,
    avg(v) FILTER (diagnosed = 1) AS mean_1, stddev_samp(v) FILTER (diagnosed = 1) AS sd_1"""

_ONES_PCT_SQL = """
    100 * avg(flag) AS ones_pct_all,
    100 * avg(flag) FILTER (diagnosed = 0) AS ones_pct_0,
    100 * avg(flag) FILTER (diagnosed = 1) AS ones_pct_1"""

_TOP_CATEGORY_SQL = """
    coalesce(first(v ORDER BY n_level DESC, v) FILTER (v IS NOT NULL), '') AS top_category,
    100 * coalesce(max(n_level) FILTER (v IS NOT NULL), 0) / count(*) AS top_pct"""

_IS_BINARY_SQL = "count(DISTINCT v) <= 2 AND count(flag) = count(v)"

DESCRIPTIVE_TABLE = f"""
SELECT feature, 'numeric' AS kind, {_MISSING_PCT_SQL}, {_MEAN_STDDEV_SQL} FROM {UNPIVOTED_SCREENING_NUMERIC} GROUP BY feature
UNION ALL BY NAME
SELECT feature, 'binary' AS kind, {_MISSING_PCT_SQL}, {_ONES_PCT_SQL} FROM {UNPIVOTED_SCREENING_CATEGORICAL} GROUP BY feature HAVING {_IS_BINARY_SQL}
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, {_MISSING_PCT_SQL}, {_TOP_CATEGORY_SQL}
FROM (SELECT *, count(*) OVER (PARTITION BY feature, v) AS n_level FROM {UNPIVOTED_SCREENING_CATEGORICAL})
GROUP BY feature HAVING NOT ({_IS_BINARY_SQL})
"""

# Round count ratios with integer arithmetic so that exact halfway values can be detected.
SUMMARY_ENTRIES = f"""
WITH classes AS (
    SELECT diagnosed::VARCHAR AS entry, count(*) AS n FROM screenings WHERE diagnosed IS NOT NULL GROUP BY 1),
ratios(field, entry, part, whole, unit) AS (
    SELECT 'imbalance_ratio', '', min(n), max(n), 10000 FROM classes
    UNION ALL SELECT 'class_pct', entry, n, (SELECT count(*) FROM screenings), 100 FROM classes
    UNION ALL SELECT 'missing_pct', feature, count(*) - count(v), count(*), 100 FROM {UNPIVOTED_SCREENING_NUMERIC} GROUP BY 2
    UNION ALL SELECT 'missing_pct', feature, count(*) - count(v), count(*), 100 FROM {UNPIVOTED_SCREENING_CATEGORICAL} GROUP BY 2
    UNION ALL SELECT 'missing_pct', 'diagnosed', count(*) - count(diagnosed), count(*), 100 FROM screenings
    UNION ALL SELECT 'sparsity_pct_numeric', feature, count(*) FILTER (v = 0), count(*), 100
        FROM {UNPIVOTED_SCREENING_NUMERIC} GROUP BY 2
)
SELECT field, entry, (quotient + (2 * rest + quotient % 2 > whole)::INT) / unit AS amount
FROM (SELECT *, 10000 * part // whole AS quotient, 10000 * part % whole AS rest FROM ratios)
UNION ALL SELECT 'n_samples', '', count(*) FROM screenings
UNION ALL SELECT 'n_features', '', {len(SCREENING_FEATURES)}
UNION ALL SELECT 'target_entropy_bits', '', CASE WHEN count(diagnosed) > 0 THEN round(entropy(diagnosed), 4) END
    FROM screenings
UNION ALL SELECT 'class_counts', entry, n FROM classes
UNION ALL SELECT 'numeric_features', * FROM unnest({list(SCREENING_NUMERIC)}) WITH ORDINALITY
UNION ALL SELECT 'categorical_features', * FROM unnest({list(SCREENING_CATEGORICAL)}) WITH ORDINALITY
"""

TABLE_PREVIEW = """
SELECT screening_id, site_id, row_number() OVER (PARTITION BY site_id ORDER BY screening_id)::INT AS row_no,
    count(*) OVER (PARTITION BY site_id) AS n_site_rows, age, mcv, b12_level, referral, note, diagnosed
FROM screenings QUALIFY row_no <= 12
"""

COLUMN_ROLES = f"""
SELECT feature, list_position({list(SCREENING_FEATURES)}, feature) AS column_no, column_role, n_distinct, binary_like
FROM (
    SELECT feature, 'numeric' AS column_role, count(DISTINCT v) AS n_distinct,
        coalesce(bool_and(v IN (0, 1)), true) AS binary_like
    FROM {UNPIVOTED_SCREENING_NUMERIC} GROUP BY feature
    UNION ALL
    SELECT feature, 'categorical', count(DISTINCT v), {_IS_BINARY_SQL} FROM {UNPIVOTED_SCREENING_CATEGORICAL} GROUP BY feature)
"""

CLASS_DISTRIBUTION = """
SELECT diagnosed, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM blood_panels) AS pct
FROM blood_panels WHERE diagnosed IS NOT NULL GROUP BY diagnosed
"""

SITE_CLASS_BALANCE = """
SELECT site_id, count(*) AS n_samples, count(diagnosed) AS n_labelled, count(DISTINCT diagnosed)::INT AS n_classes,
    min(n_class) / max(n_class) AS imbalance_ratio,
    CASE WHEN count(diagnosed) > 0 THEN entropy(diagnosed) END AS entropy_bits
FROM (SELECT *, nullif(count(diagnosed) OVER (PARTITION BY site_id, diagnosed), 0) AS n_class FROM screenings)
GROUP BY site_id
"""

MISSINGNESS_AND_SPARSITY = f"""
SELECT column_name, n_missing, 100 * n_missing / n AS missing_pct, n_zero, 100 * n_zero / n AS zero_pct,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place
FROM (
    SELECT feature AS column_name, count(*) AS n, count(*) - count(v) AS n_missing, count(*) FILTER (v = 0) AS n_zero
    FROM {UNPIVOTED_PANELS} GROUP BY feature
    UNION ALL SELECT 'diagnosed', count(*), count(*) - count(diagnosed), NULL FROM blood_panels)
"""

_PANEL_VALUES_WITH_ID = f"(SELECT panel_id, feature, v FROM {UNPIVOTED_PANELS})"

CORRELATION_MATRIX = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_rows,
    CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
        THEN corr(a.v, b.v) END AS pearson_r
FROM {_PANEL_VALUES_WITH_ID} a JOIN {_PANEL_VALUES_WITH_ID} b USING (panel_id) GROUP BY 1, 2
"""


def _build_histogram_sql(condition: str, keys: str) -> str:
    return f"""
    WITH cells AS (SELECT {keys}, v FROM {UNPIVOTED_PANELS} WHERE v IS NOT NULL AND {condition}),
    spans AS (
        SELECT {keys}, count(*) AS n, min(v) AS low, max(v) AS high,
            quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
            CASE WHEN low = high THEN 1 ELSE ceil(greatest(
                log2(n) + 1, least(2 * sqrt(n), (high - low) * cbrt(n) / nullif(2 * iqr, 0)))) END::INT AS k
        FROM cells GROUP BY {keys}),
    bins AS (
        SELECT *, CASE WHEN low = high THEN low - 0.5 ELSE low + bin_no * ((high - low) / k) END AS low_edge,
            CASE WHEN low = high THEN high + 0.5 WHEN bin_no = k - 1 THEN high
                ELSE low + (bin_no + 1) * ((high - low) / k) END AS high_edge
        FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM spans))
    SELECT {keys}, bin_no, low_edge, high_edge,
        coalesce(sum(n_value) FILTER (v >= low_edge AND (v < high_edge OR bin_no = k - 1)), 0)::BIGINT AS n_values
    FROM bins JOIN (SELECT *, count(*) AS n_value FROM cells GROUP BY ALL) USING ({keys})
    GROUP BY {keys}, bin_no, low_edge, high_edge
    """


AUTO_HISTOGRAM = _build_histogram_sql("true", "feature")
CLASS_HISTOGRAM = _build_histogram_sql(
    f"diagnosed IN (0, 1) AND feature IN {LAB_ANALYTES[:6]}", "feature, diagnosed"
)

FEATURE_MEDIANS = " UNION ALL ".join(
    f"""SELECT feature, '{subset}' AS subset, count(v) FILTER ({condition}) AS n_values,
        median(v) FILTER ({condition}) AS median_value
    FROM {UNPIVOTED_PANELS} GROUP BY feature"""
    for subset, condition in (
        ("all", "true"),
        ("class0", "diagnosed = 0"),
        ("class1", "diagnosed = 1"),
    )
)

SITE_NUMERIC_DESCRIPTIVES = f"SELECT site_id, feature, {_MISSING_PCT_SQL}, {_MEAN_STDDEV_SQL} FROM {UNPIVOTED_PANELS} GROUP BY 1, 2"

SITE_BINARY_DESCRIPTIVES = f"""
SELECT site_id, feature, 100 * (count(*) - count(flag)) / count(*) AS missing_pct, {_ONES_PCT_SQL}
FROM {UNPIVOTED_SCREENING_CATEGORICAL} WHERE feature IN ('vegan_diet', 'family_history') GROUP BY 1, 2
"""

SITE_CATEGORICAL_DESCRIPTIVES = f"""
SELECT site_id, feature, {_MISSING_PCT_SQL}, {_TOP_CATEGORY_SQL}
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, feature, v) AS n_level FROM {UNPIVOTED_SCREENING_CATEGORICAL})
WHERE feature IN ('smoker', 'referral', 'note') GROUP BY 1, 2
"""

CONTINGENCY_TABLE = f"""
SELECT feature, v AS category, count(*) FILTER (diagnosed = 0) AS n_class0, count(*) FILTER (diagnosed = 1) AS n_class1
FROM {UNPIVOTED_SCREENING_CATEGORICAL} WHERE diagnosed IN (0, 1) AND v IS NOT NULL GROUP BY 1, 2
"""
