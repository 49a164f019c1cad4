"""SQL builders for statistical formulas. Arguments and return values are SQL expression strings."""

from __future__ import annotations

from cohortscope.functions.columns import double_sql

# Probabilities are clipped this far from 0 and 1 to keep the log loss finite.
PROBABILITY_CLIP = 2.0**-52

# Normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-300

# Commons Math ships with Spark, so its special functions run inside the executors' JVMs.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def share(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero or null."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def sigmoid(margin: str) -> str:
    return f"1D / (1D + exp(-({margin})))"


def row_log_loss(label: str, probability: str) -> str:
    """Return the per-row log loss: the negative natural log of the clipped true-class probability."""
    low = double_sql(PROBABILITY_CLIP)
    high = double_sql(1 - PROBABILITY_CLIP)
    return f"-ln(least(greatest(IF({label} = 1, {probability}, 1D - {probability}), {low}), {high}))"


def binary_entropy(probability: str) -> str:
    """Return the entropy, in bits, of a Bernoulli distribution with the given ``probability``."""
    p = f"({probability})"
    q = f"(1D - ({probability}))"
    return f"IF({p} IN (0D, 1D), 0D, -{p} * log2({p}) - {q} * log2({q}))"


def sample_variance(value: str) -> str:
    """Aggregate the sample variance: null for fewer than two values, exactly 0 for constants in any partition merge order."""
    return (
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )


def ci95(stddev: str, count: str) -> str:
    """Return the half-width of the mean's 95% confidence interval, or 0 if ``stddev`` is null."""
    return f"{double_sql(Z_95)} * coalesce({stddev}, 0D) / sqrt(greatest({count}, 1))"


def _special_function_sql(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}', '{method}', {double_args}))"


def t_tail(statistic: str, dof: str) -> str:
    """Return the two-sided p-value for a Student's t statistic.

    Small p-values are computed directly rather than as a complement. This avoids catastrophic
    cancellation and preserves relative accuracy down to the smallest doubles.
    """
    t_squared = f"pow({statistic}, 2)"
    central_prob = _special_function_sql(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / ({dof} + {t_squared})",
        "0.5",
        f"{dof} / 2",
    )
    tail_prob = _special_function_sql(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t_squared})", f"{dof} / 2", "0.5"
    )
    return f"CASE WHEN isnull({statistic} + {dof}) THEN NULL WHEN {t_squared} < 1 THEN 1D - {central_prob} ELSE {tail_prob} END"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return the upper-tail probability of the chi-square distribution."""
    tail_prob = _special_function_sql(
        "Gamma", "regularizedGammaQ", f"{dof} / 2", f"{statistic} / 2"
    )
    return f"IF(isnull({statistic} + {dof}), NULL, {tail_prob})"


def reported_p_value(p_value: str) -> str:
    return f"IF({p_value} < {double_sql(MIN_P_VALUE)}, 0D, {p_value})"
