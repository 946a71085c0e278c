"""Aggregates that handle edge cases Spark's built-ins leave undefined or define differently."""

STATISTICS = ("sum", "mean", "max", "min", "std", "skew")


def has_multiple_values(value: str) -> str:
    """Check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return f"(min({value}) < max({value}))"


def sample_skew(value: str) -> str:
    """Compute bias-corrected skewness (G1). Returns null for fewer than three values and 0 if all are equal."""
    n = f"double(count({value}))"
    corrected_skew = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return f"CASE WHEN {n} < 3 THEN NULL WHEN {has_multiple_values(value)} THEN {corrected_skew} ELSE 0D END"


def describe(column: str) -> dict[str, str]:
    """Return six summary statistics for a column, named ``<column>_<statistic>``. The sum of no values is 0."""
    return {
        f"{column}_sum": f"coalesce(sum({column}), 0D)",
        f"{column}_mean": f"try_divide(sum({column}), count({column}))",
        f"{column}_max": f"max({column})",
        f"{column}_min": f"min({column})",
        f"{column}_std": f"stddev_samp({column})",
        f"{column}_skew": sample_skew(column),
    }


def correlation(y: str, x: str) -> str:
    """Compute the Pearson correlation. Returns null for fewer than three pairs or if either input is constant."""
    return _when_defined(
        y, x, f"try_divide(covar_pop({y}, {x}), sqrt(var_pop({y}) * var_pop({x})))"
    )


def slope(y: str, x: str) -> str:
    """Compute the least-squares slope of ``y`` on ``x``. Returns null in the same cases as :func:`correlation`."""
    return _when_defined(y, x, f"try_divide(covar_pop({y}, {x}), var_pop({x}))")


def regression_scores(actual: str, predicted: str) -> dict[str, str]:
    """Return the regression metrics MAE, MSE, RMSE, R2, RMSLE and MAPE.

    Battery output can be negative, so RMSLE uses absolute values. MAPE is a fraction and skips zero
    actuals, and R2 is null when the actuals are constant.
    """
    error = f"(({predicted}) - ({actual}))"
    mse = f"avg({error} * {error})"
    return {
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"CASE WHEN {has_multiple_values(actual)} THEN 1 - try_divide({mse}, var_pop({actual})) END",
        "rmsle": f"sqrt(avg(pow(log1p(abs({predicted})) - log1p(abs({actual})), 2)))",
        "mape": f"avg(try_divide(abs({error}), abs({actual})))",
    }


def _when_defined(y: str, x: str, value: str) -> str:
    return f"CASE WHEN count(*) >= 3 AND {has_multiple_values(y)} AND {has_multiple_values(x)} THEN {value} END"
